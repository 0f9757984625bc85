"""Statistics against closed forms and NumPy brute force on built samples."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import stats


def groups(spark, data: dict):
    rows = [(g, float(v)) for g, vals in data.items() for v in vals]
    return spark.createDataFrame(rows, "source string, price double")


def test_t_test_closed_form(spark):
    r = stats.t_test(groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6]}), "price", "source", "a", "b").first()
    assert math.isclose(r.t_statistic, -3.674235, rel_tol=1e-6) and r.df == 4
    assert math.isclose(r.p_value, 0.021312, abs_tol=1e-6) and r.significant and r.status == "ok"


def test_t_test_insufficient(spark):
    r = stats.t_test(groups(spark, {"a": [1, 2, 3]}), "price", "source", "a", "b").first()
    assert (r.t_statistic, r.p_value, r.significant, r.status) == (0.0, 1.0, False, "insufficient")
    r = stats.t_test(groups(spark, {"a": [2, 2], "b": [2, 2]}), "price", "source", "a", "b").first()
    assert r.status == "insufficient"


def test_anova_and_table(spark):
    df = groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6], "c": [7, 8, 9], "d": [100]})
    r = stats.one_way_anova(df, "price", "source").first()
    assert math.isclose(r.f_statistic, 27.0) and math.isclose(r.p_value, 0.001, rel_tol=1e-6) and r.groups == 3
    t = {x.term: x for x in stats.anova_table(groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6], "c": [7, 8, 9]}),
                                              "price", "source").collect()}
    assert math.isclose(t["C(source)"].sum_sq, 54) and math.isclose(t["Residual"].sum_sq, 6)
    assert t["C(source)"].df == 2 and t["Residual"].df == 6 and t["Residual"].F is None


def test_f_equals_t_squared(spark):
    df = groups(spark, {"a": [1, 2, 3, 7], "b": [4, 5, 6, 9, 10]})
    t = stats.t_test(df, "price", "source", "a", "b").first()
    f = stats.one_way_anova(df, "price", "source").first()
    assert math.isclose(f.f_statistic, t.t_statistic ** 2) and math.isclose(f.p_value, t.p_value, rel_tol=1e-9)


def test_mean_interval(spark):
    r = stats.mean_intervals(groups(spark, {"a": [1, 2, 3], "b": [5]}), "price", "source").collect()
    assert len(r) == 1 and math.isclose(r[0].high - r[0].mean, 2.484138, rel_tol=1e-6)


def test_mann_whitney_exact_and_normal(spark):
    df = spark.createDataFrame([("x", float(v)) for v in range(1, 6)] + [("y", float(v)) for v in range(6, 11)],
                               "virtual_category string, price double")
    r = stats.mann_whitney(df, "price", "virtual_category", "x", "y").first()
    assert r.u_statistic == 0 and math.isclose(r.p_value, 2 / 252)
    # With ties the normal approximation applies; compare with a direct computation.
    a = [1, 2, 2, 3, 5, 8, 8, 9, 10, 11]
    b = [2, 3, 3, 4, 6, 7, 8, 12, 13, 14, 15]
    df = spark.createDataFrame([("x", float(v)) for v in a] + [("y", float(v)) for v in b],
                               "virtual_category string, price double")
    r = stats.mann_whitney(df, "price", "virtual_category", "x", "y").first()
    allv = sorted(a + b)
    ranks = {v: (2 * allv.index(v) + allv.count(v) + 1) / 2 for v in set(allv)}
    u1 = sum(ranks[v] for v in a) - len(a) * (len(a) + 1) / 2
    n1, n2, n = len(a), len(b), len(a) + len(b)
    ties = sum(allv.count(v) ** 3 - allv.count(v) for v in set(allv))
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (max(u1, n1 * n2 - u1) - n1 * n2 / 2 - 0.5) / sigma
    assert r.u_statistic == u1 and math.isclose(r.p_value, math.erfc(z / math.sqrt(2)), rel_tol=1e-9)
    small = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "virtual_category string, price double")
    assert stats.mann_whitney(small, "price", "virtual_category", "x", "y").first().status == "insufficient"


def test_effect_size_and_power(spark):
    df = groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6]})
    assert stats.effect_size(df, "price", "source").first().effect_size == -3.0
    same = groups(spark, {"a": [1, 2, 3, 4], "b": [2, 3, 1, 4]})
    p = stats.statistical_power(same, "price", "source").first()
    assert p.effect_size == 0 and math.isclose(p.power, 0.05, abs_tol=1e-4)
    one = groups(spark, {"a": [1], "b": [4, 5]})
    assert stats.statistical_power(one, "price", "source").first().status == "insufficient"


def test_shapiro_wilk(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "price double")
    r = stats.normality_test(df, "price").first()
    assert math.isclose(r.w_statistic, 0.964286, abs_tol=1e-6) and math.isclose(r.p_value, 0.636887, abs_tol=1e-5)
    rng = np.random.default_rng(1)
    normal = spark.createDataFrame([(float(v),) for v in rng.normal(10, 2, 400)], "price double")
    skewed = spark.createDataFrame([(float(v),) for v in rng.exponential(2, 400)], "price double")
    assert stats.normality_test(normal, "price").first().p_value > 0.01
    assert stats.normality_test(skewed, "price").first().p_value < 1e-6


def test_tukey_two_groups_matches_t_test(spark):
    df = groups(spark, {"a": [1, 2, 3], "b": [4, 5, 6]})
    r = stats.tukey_hsd(df, "price", "source").first()
    assert r.meandiff == 3.0 and math.isclose(r.p_adj, 0.021312, abs_tol=1e-5) and r.reject


def test_iqr_outliers(spark):
    df = spark.createDataFrame([(f"p{i}", float(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
                               "product_id string, price double")
    out = stats.iqr_outliers(df, "price", "product_id").collect()
    assert [(r.price, r.low_fence, r.high_fence) for r in out] == [(100.0, -1.0, 7.0)]


def test_ols_matches_numpy_and_handles_rank_deficiency(spark):
    rng = np.random.default_rng(5)
    n = 200
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.5, size=n)
    zero = np.zeros(n)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(z)) for a, b, c, z in zip(y, x1, x2, zero)],
                               "price double, discount_pct double, rating double, is_amazon double")
    fit = stats.OLSFit(df, "price", ["discount_pct", "rating", "is_amazon"])
    design = np.column_stack([np.ones(n), x1, x2, zero])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.rank == 3
    assert np.allclose(fit.coef, want, atol=1e-8)
    se = fit.std_errors()
    assert se[3] is None and se[1] is not None


def test_correlation_matrix(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=50)
    b = a * 0.5 + rng.normal(size=50)
    rows = [(float(x), float(y), None if i % 7 == 0 else 4.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "price double, discount_pct double, rating double")
    got = {(r.x, r.y): (r.r, r.n) for r in stats.correlation_matrix(df, ["price", "discount_pct", "rating"]).collect()}
    assert math.isclose(got[("price", "discount_pct")][0], np.corrcoef(a, b)[0, 1], rel_tol=1e-9)
    assert got[("price", "discount_pct")] == got[("discount_pct", "price")]
    assert got[("price", "price")][0] == 1.0
    assert got[("rating", "price")][0] is None and got[("rating", "price")][1] == 42


def test_histogram_and_density(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "price double")
    h = stats.histogram(df, "price", 3).collect()
    assert [r["count"] for r in h] == [3, 1, 1] and h[-1].high == 10.0
    same = stats.histogram(spark.createDataFrame([(5.0,), (5.0,)], "price double"), "price", 4).collect()
    assert [r["count"] for r in same] == [2, 0, 0, 0]
    data = np.array([1.0, 2.0, 2.5, 4.0, 10.0])
    d = stats.density(df, "price", 11).collect()
    h_bw = data.std(ddof=1) * len(data) ** (-0.2)
    for r in d:
        want = np.mean(np.exp(-((r.x - data) / h_bw) ** 2 / 2) / (h_bw * math.sqrt(2 * math.pi)))
        assert math.isclose(r.density, want, rel_tol=1e-9)


def test_box_summary(spark):
    df = groups(spark, {"a": [1, 2, 3, 4, 100], "b": [5, 5]})
    got = {r.source: r for r in stats.box_summary(df, "price", "source").collect()}
    a = got["a"]
    assert (a.q1, a.median, a.q3, a.lower_whisker, a.upper_whisker, a.outliers) == (2, 3, 4, 1, 4, 1)
    assert got["b"].outliers == 0


def test_describe(spark):
    df = spark.createDataFrame([(1.0, None, 4.0), (2.0, None, None), (4.0, None, 3.0)],
                               "price double, discount_pct double, rating double")
    got = {r.column_name: r for r in stats.describe(df, ["price", "discount_pct", "rating"]).collect()}
    assert got["price"].q25 == 1.5 and got["price"].q75 == 3.0 and got["price"]["count"] == 3
    assert got["discount_pct"]["count"] == 0 and got["discount_pct"].mean is None
    assert got["rating"].std == pytest.approx(math.sqrt(0.5))
