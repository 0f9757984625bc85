"""Tests between groups and the regression within products, against closed forms and NumPy. All rows are made up."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from pricelens.functions import distributions as dist
from pricelens.operators import stats
from pricelens.operators.differences import difference_tests
from pricelens.operators.panel import panel_regression


def test_chi_square_tail():
    assert dist.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05)
    assert dist.chi2_sf(5.991464547107979, 2) == pytest.approx(0.05)
    assert dist.chi2_sf(18.307038053275146, 10) == pytest.approx(0.05)
    assert dist.chi2_sf(0.0, 3) == 1.0


def _ranks(values):
    return [sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values]


def test_difference_tests_equal_closed_forms_with_ties(spark):
    groups = {"a": [1.0, 2.0, 2.0, 9.0], "b": [2.0, 5.0, 6.0], "c": [7.0, 7.0, 8.0, 9.0, 20.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("single", 4.0), (None, 1.0), (None, 2.0), ("a", None)]
    found = {(r.test, r.group_a, r.group_b): r for r in difference_tests(spark.createDataFrame(rows, "g string, v double"), "v", "g").collect()}
    assert set(found) == {("kruskal_wallis", None, None), ("levene", None, None), ("t_test", "a", "b"), ("t_test", "a", "c"), ("t_test", "b", "c")}

    values = [v for of_group in groups.values() for v in of_group]
    ranks, n, start, h = _ranks(values), len(values), 0, 0.0
    for of_group in groups.values():
        h += sum(ranks[start:start + len(of_group)]) ** 2 / len(of_group)
        start += len(of_group)
    h = (12 / (n * (n + 1)) * h - 3 * (n + 1)) / (1 - sum(values.count(v) ** 3 - values.count(v) for v in set(values)) / (n ** 3 - n))
    row = found["kruskal_wallis", None, None]
    assert row.statistic == pytest.approx(h) and row.p_value == row.p_adjusted == pytest.approx(math.exp(-h / 2))

    distances = [[abs(v - np.median(of_group)) for v in of_group] for of_group in groups.values()]
    grand = np.mean(sum(distances, []))
    between = sum(len(d) * (np.mean(d) - grand) ** 2 for d in distances) / 2
    f = between / (sum(((np.array(d) - np.mean(d)) ** 2).sum() for d in distances) / (n - 3))
    assert found["levene", None, None].statistic == pytest.approx(f)
    assert found["levene", None, None].p_value == pytest.approx(dist.f_sf(f, 2, n - 3))

    pairs = sorted((r for r in found.values() if r.test == "t_test"), key=lambda r: r.p_value)
    adjusted = 0.0
    for place, row in enumerate(pairs):
        adjusted = max(adjusted, min(1.0, (3 - place) * row.p_value))
        a, b = np.array(groups[row.group_a]), np.array(groups[row.group_b])
        pooled = (a.var(ddof=1) * (len(a) - 1) + b.var(ddof=1) * (len(b) - 1)) / (len(a) + len(b) - 2)
        assert row.statistic == pytest.approx((a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b))))
        assert row.p_adjusted == pytest.approx(adjusted)


def test_difference_tests_without_differences(spark):
    for rows in ([], [("a", 1.0), ("a", 1.0)], [("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0)]):
        found = difference_tests(spark.createDataFrame(rows, "g string, v double"), "v", "g").collect()
        assert [tuple(r)[3:] for r in found] == [(0.0, 1.0, 1.0)] * len(found) and len(found) == (3 if len(rows) == 4 else 2)


def test_anova_has_no_limit_of_groups(spark):
    rows = spark.range(300_000).selectExpr("cast(id % 120000 as string) g", "cast(id % 7 as double) v")
    row = stats.one_way_anova(rows, "v", "g").first()
    assert row.status == "ok" and row.groups == 120_000 and row.n == 300_000


def test_panel_regression_equals_numpy(spark):
    random.seed(4)
    start, rows = dt.datetime(2026, 1, 5), []
    for product, count in [("hot", 400), ("single", 1), *[(f"p{i}", random.randrange(2, 9)) for i in range(30)]]:
        level, trend = random.uniform(50, 5000), random.gauss(0, 0.3)
        for _ in range(count):
            days, discount, rating = random.uniform(0, 90), random.randrange(0, 40), random.uniform(1, 5)
            rows.append((product, level - 2.5 * discount + 3 * rating + trend * days + random.gauss(0, 5), float(discount), rating, start + dt.timedelta(days=days)))
    rows += rows[:50] + [("p1", 5.0, None, 4.0, start), ("p2", 5.0, 1.0, 4.0, None)]
    schema = "product_id string, price double, discount_pct double, rating double, scraped_at timestamp"
    found = panel_regression(spark.createDataFrame(rows, schema)).collect()

    # "single" is repeated only if it lies among the repeated rows, which are all of "hot".
    used = [r for r in rows if None not in r and r[0] != "single"]
    names = sorted({r[0] for r in used})
    of = np.array([names.index(r[0]) for r in used])
    data = np.array([[r[1], r[2], r[3], (r[4] - start).total_seconds() / 86400] for r in used])
    data -= np.array([data[of == i].mean(axis=0) for i in range(len(names))])[of]
    y, x = data[:, 0], data[:, 1:]
    inverse = np.linalg.inv(x.T @ x)
    coef = inverse @ x.T @ y
    scores = np.array([x[of == i].T @ (y - x @ coef)[of == i] for i in range(len(names))])
    n, k = len(used), len(names)
    errors = np.sqrt(np.diag(k / (k - 1) * (n - 1) / (n - 3) * inverse @ scores.T @ scores @ inverse))
    assert [r.term for r in found] == ["discount_pct", "rating", "days"]
    for row, b, error in zip(found, coef, errors):
        assert (row.n, row.products) == (n, k) and (row.coef, row.std_err, row.t) == pytest.approx((b, error, b / error), rel=1e-7)
        assert row.p_value == pytest.approx(dist.t_two_sided(b / error, k - 1))
    constant = spark.createDataFrame([r[:3] + (4.0,) + r[4:] for r in rows], schema)
    assert panel_regression(constant).collect() == []
