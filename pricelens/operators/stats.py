"""Statistical tests and models as Spark jobs.

Spark computes all row-level work (moments, cross-products, ranks, order
statistics, residual sums); only per-group or per-model aggregates reach the
driver, where ``pricelens.functions.distributions`` turns them into tail
probabilities. Results are small DataFrames: one row per test, group or term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import distributions as dist
from pricelens.operators.common import join_small, previous_row, stored
from pricelens.operators.quantiles import group_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _round_half_up(x: float | None, places: int) -> float | None:
    if x is None or (isinstance(x, float) and (math.isnan(x) or math.isinf(x))):
        return None
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """``g``, ``n``, ``mean`` and sample variance ``var`` (NULL for one row) for every group with values."""
    return df.filter(F.col(value).isNotNull()).groupBy(F.col(group).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var"))


def _moments_of(df: DataFrame, value: str, group: str, *names: str | None) -> list:
    """The moments of the named groups, None for one without values."""
    found = {r.g: r for r in group_moments(df.filter(F.col(group).isin(*names)), value, group).collect()}
    return [found.get(name) for name in names]


# ---------------------------------------------------------------- describe

def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max per column."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).cast("double").alias(f"{c}__min"),
                 F.max(v).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in ("count", "mean", "std", "min", "max")])
                     for c in columns])
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])))
    quartiles = group_quantiles(values, "value", ["column_name"], QUARTILES).drop("n")
    return join_small(wide.select(F.inline(rows)), quartiles, ["column_name"]).select(
        "column_name", "count", "mean", "std", "min", *[F.get("q", i).alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "max")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r over pairwise-complete rows for every ordered pair (one scan)."""
    aggs = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            if j < i:
                continue
            n = F.regr_count(F.col(y), F.col(x))
            sxx, syy, sxy = F.regr_sxx(F.col(y), F.col(x)), F.regr_syy(F.col(y), F.col(x)), F.regr_sxy(F.col(y), F.col(x))
            ok = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.when(ok, F.lit(1.0) if i == j else F.try_divide(sxy, F.sqrt(sxx * syy)))
            aggs += [r.alias(f"r_{i}_{j}"), n.alias(f"n_{i}_{j}")]
    wide = df.agg(*aggs)
    pairs = []
    for i, x in enumerate(columns):
        for j, y in enumerate(columns):
            a, b = (i, j) if i <= j else (j, i)
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                  F.col(f"r_{a}_{b}").alias("r"), F.col(f"n_{a}_{b}").alias("n")))
    return wide.select(F.inline(F.array(*pairs)))


# ---------------------------------------------------------------- two-group tests

def pooled_t(n_a: int, mean_a: float, var_a: float | None, n_b: int, mean_b: float, var_b: float | None) -> tuple[float, float] | None:
    """t with pooled variance and its two-sided p; None where they are undefined."""
    dfree = n_a + n_b - 2
    if dfree <= 0:
        return None
    pooled = ((var_a or 0.0) * (n_a - 1) + (var_b or 0.0) * (n_b - 1)) / dfree
    spread = math.sqrt(pooled * (1.0 / n_a + 1.0 / n_b))
    if not spread > 0:
        return None
    t = (mean_a - mean_b) / spread
    p = dist.t_two_sided(t, dfree)
    return None if math.isnan(t) or math.isnan(p) else (t, p)


def t_test(df: DataFrame, value: str, group: str, a: str, b: str) -> DataFrame:
    spark = df.sparkSession
    ra, rb = _moments_of(df, value, group, a, b)
    na, nb = (ra.n if ra else 0), (rb.n if rb else 0)
    result = (0.0, na + nb - 2, 1.0, False, na, nb, "insufficient")
    if ra and rb and (test := pooled_t(na, ra.mean, ra.var, nb, rb.mean, rb.var)):
        result = (test[0], na + nb - 2, test[1], test[1] < 0.05, na, nb, "ok")
    return spark.createDataFrame([result], "t_statistic double, df bigint, p_value double, significant boolean, "
                                           "n_a bigint, n_b bigint, status string")


def default_pair(df: DataFrame, group: str) -> tuple[str | None, str | None]:
    """The two smallest non-null group names."""
    rows = (df.select(group).filter(F.col(group).isNotNull()).distinct()
            .orderBy(group).limit(2).collect())
    names = [r[0] for r in rows] + [None, None]
    return names[0], names[1]


def _cohen(ra, rb) -> float | None:
    if not ra or not rb or ra.n < 2 or rb.n < 2:
        return None
    den = math.sqrt(((ra.var or 0.0) + (rb.var or 0.0)) / 2.0)
    if den == 0:
        return None
    return (ra.mean - rb.mean) / den


def effect_size(df: DataFrame, value: str, group: str, a: str | None = None, b: str | None = None) -> DataFrame:
    if a is None or b is None:
        a, b = default_pair(df, group)
    d = _cohen(*_moments_of(df, value, group, a, b))
    row = (a, b, _round_half_up(d, 4), "ok" if d is not None else "insufficient")
    return df.sparkSession.createDataFrame([row], "group_a string, group_b string, effect_size double, status string")


def statistical_power(df: DataFrame, value: str, group: str, a: str | None = None, b: str | None = None,
                      alpha: float = 0.05) -> DataFrame:
    if a is None or b is None:
        a, b = default_pair(df, group)
    ra, rb = _moments_of(df, value, group, a, b)
    n = ra.n if ra else 0
    d = _cohen(ra, rb)
    if d is None or n < 2:
        row = (a, b, n, d, None, "insufficient")
    else:
        row = (a, b, n, d, _round_half_up(dist.nct_power(d, n, alpha), 4), "ok")
    return df.sparkSession.createDataFrame(
        [row], "group_a string, group_b string, n bigint, effect_size double, power double, status string")


def mean_intervals(df: DataFrame, value: str, group: str, level: float = 0.95) -> DataFrame:
    """Confidence interval of each group's mean, for groups with more than one value."""
    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in batches:
            half = [dist.t_ppf(1 - (1 - level) / 2, n - 1) * math.sqrt(var / n) for n, var in zip(groups["n"], groups["var"])]
            yield pd.DataFrame({"source": groups["g"], "n": groups["n"], "mean": groups["mean"],
                                "low": groups["mean"] - half, "high": groups["mean"] + half})

    groups = group_moments(df.filter(F.col(group).isNotNull()), value, group).filter("n > 1")
    return groups.mapInPandas(bounds, "source string, n bigint, mean double, low double, high double")


# ---------------------------------------------------------------- ANOVA family

class Anova(NamedTuple):
    """Sums of squares between and within ``k`` groups of ``n`` values, with F and its p (None where undefined)."""

    between: float
    within: float
    k: int
    n: int
    f: float | None
    p: float | None


def anova_totals(groups: DataFrame) -> tuple[int, int, Anova | None]:
    """The number of groups and of values, and the analysis of variance, None without any freedom.

    ``groups`` are moments; however many there are, only sums reach the driver.
    """
    weighted = F.sum(F.col("n") * F.col("mean"))
    t = groups.agg(F.count("*").alias("k"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"), weighted.alias("total")).first()
    if t.k < 2 or t.n <= t.k:
        return t.k, t.n, None
    sums = groups.agg(F.sum(F.col("n") * (F.col("mean") - t.total / t.n) ** 2).alias("between"),
                      F.sum(F.coalesce("var", F.lit(0.0)) * (F.col("n") - 1)).alias("within")).first()
    f = sums.between / (t.k - 1) / (sums.within / (t.n - t.k)) if sums.within > 0 else None
    return t.k, t.n, Anova(sums.between, sums.within, t.k, t.n, f, None if f is None else dist.f_sf(f, t.k - 1, t.n - t.k))


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """F and p over groups with more than one row; (0, 1) when insufficient."""
    groups = stored(group_moments(df.filter(F.col(group).isNotNull()), value, group).filter("n > 1"), "group-moments")
    k, n, found = anova_totals(groups)
    row = (found.f, found.p, k, n, "ok") if found and found.f is not None else (0.0, 1.0, k, n, "insufficient")
    return df.sparkSession.createDataFrame([row], "f_statistic double, p_value double, groups bigint, n bigint, status string")


def anova_table(df: DataFrame, value: str, group: str) -> DataFrame:
    found = anova_totals(stored(group_moments(df, value, group), "group-moments"))[2]
    rows = [("C(source)", found.between, float(found.k - 1), found.f, found.p),
            ("Residual", found.within, float(found.n - found.k), None, None)] if found else []
    return df.sparkSession.createDataFrame(rows, "term string, sum_sq double, df double, F double, p_value double")


def group_pairs(groups: DataFrame) -> DataFrame:
    """Every pair of groups once, in the order of their names with NULL last: moments with suffixes 1 and 2."""
    one, other = (groups.select(*[F.col(c).alias(f"{c}{i}") for c in groups.columns]) for i in (1, 2))
    return one.join(other, (F.col("g1") < F.col("g2")) | (F.col("g1").isNotNull() & F.col("g2").isNull()))


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey comparisons of every pair of groups, computed on executors; none when the ANOVA isn't significant."""
    schema = "group1 string, group2 string, meandiff double, p_adj double, lower double, upper double, reject boolean"
    groups = stored(group_moments(df, value, group), "group-moments")
    k, n, found = anova_totals(groups)
    if found is None or found.p is None or found.p >= 0.05:
        return df.sparkSession.createDataFrame([], schema)
    mse, critical = found.within / (n - k), dist.studentized_range_ppf(1 - alpha, k, n - k)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            error = np.sqrt(mse / 2.0 * (1.0 / pairs["n1"] + 1.0 / pairs["n2"]))
            diff = pairs["mean2"] - pairs["mean1"]
            p = np.array([dist.studentized_range_sf(q, k, n - k) for q in diff.abs() / error])
            yield pd.DataFrame({"group1": pairs["g1"], "group2": pairs["g2"], "meandiff": diff, "p_adj": p, "lower": diff - critical * error,
                                "upper": diff + critical * error, "reject": p < alpha})

    return group_pairs(groups).mapInPandas(compare, schema)


# ---------------------------------------------------------------- ranks

def value_ranks(df: DataFrame, value: str, count_cols: dict[str, Column] | None = None,
                buckets: int = 64) -> DataFrame:
    """Distinct values with their counts and ``below`` = rows with a smaller value.

    Distinct values are cut into ``buckets`` value ranges at approximate
    quantiles; each range is ranked in its own task and shifted by the sizes
    of the ranges before it, so no single task sorts all values.
    """
    count_cols = count_cols or {}
    counts = (df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("v"))
              .agg(F.count(F.lit(1)).alias("c"), *[e.alias(k) for k, e in count_cols.items()]))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.agg(F.percentile_approx("v", probs, 10000).alias("cuts")).first()["cuts"] or []
    cuts = sorted(set(float(c) for c in cuts if c is not None))
    cut_arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    tagged = counts.withColumn("b", F.size(F.filter(cut_arr, lambda x: x < F.col("v"))))
    sizes = {r.b: r.s for r in tagged.groupBy("b").agg(F.sum("c").alias("s")).collect()}
    offsets, run = {}, 0
    for b in sorted(sizes):
        offsets[b] = run
        run += sizes[b]
    off_map = F.create_map(*[x for b, o in offsets.items() for x in (F.lit(b), F.lit(o))]) if offsets \
        else F.create_map().cast("map<int,bigint>")
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    return tagged.select("*", (F.coalesce(F.sum("c").over(w), F.lit(0)) + F.coalesce(off_map[F.col("b")], F.lit(0)))
                         .alias("below"))


def mann_whitney(df: DataFrame, value: str, group: str, cat1: str, cat2: str) -> DataFrame:
    """Mann-Whitney U with mid-ranks; exact p for small untied samples,
    otherwise the normal approximation with tie and continuity corrections."""
    spark = df.sparkSession
    schema = "u_statistic double, p_value double, n1 bigint, n2 bigint, status string"
    rows = df.filter(F.col(group).isin(cat1, cat2) & F.col(value).isNotNull())
    ranks = value_ranks(rows, value, {"c1": F.count_if(F.col(group) == cat1)})
    agg = ranks.agg(F.sum(F.col("c1") * (F.col("below") + (F.col("c") + 1) / 2.0)).alias("r1"),
                    F.sum("c1").alias("n1"), F.sum(F.col("c") - F.col("c1")).alias("n2"),
                    F.sum(F.col("c") ** 3 - F.col("c")).alias("ties"),
                    F.max("c").alias("maxc")).first()
    n1, n2 = int(agg.n1 or 0), int(agg.n2 or 0)
    if n1 < 5 or n2 < 5:
        return spark.createDataFrame([(0.0, 1.0, n1, n2, "insufficient")], schema)
    u1 = agg.r1 - n1 * (n1 + 1) / 2.0
    u_big = max(u1, n1 * n2 - u1)
    if min(n1, n2) <= 8 and agg.maxc == 1:
        p = min(1.0, 2.0 * dist.mann_whitney_exact_sf(u_big, n1, n2))
    else:
        n = n1 + n2
        sigma = math.sqrt(n1 * n2 / 12.0 * ((n + 1) - agg.ties / (n * (n - 1))))
        p = 1.0 if sigma == 0 else min(1.0, 2.0 * dist.norm_sf((u_big - n1 * n2 / 2.0 - 0.5) / sigma))
    return spark.createDataFrame([(float(u1), p, n1, n2, "ok")], schema)


def normality_test(df: DataFrame, value: str) -> DataFrame:
    """Shapiro-Wilk W and p (Royston); ranks and weighted order statistics are
    computed on executors, only five sums reach the driver."""
    spark = df.sparkSession
    schema = "n bigint, w_statistic double, p_value double, normal boolean, reliable boolean, status string"
    vals = df.select(F.col(value).cast("double").alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    mom = vals.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vp")).first()
    n = int(mom.n)
    if n < 3:
        return spark.createDataFrame([(n, None, None, None, n <= 5000, "insufficient")], schema)
    ss = mom.vp * n
    ranks = value_ranks(vals, "x")
    # one row per observation with its 1-based rank
    obs = ranks.select("v", F.explode(F.sequence(F.col("below") + 1, F.col("below") + F.col("c"))).alias("i"))
    logit_grid, z_grid = dist.normal_scores_table()

    def scores(batches):
        for pdf in batches:
            p = (pdf["i"].to_numpy(dtype=float) - 0.375) / (n + 0.25)
            m = np.interp(np.log(p) - np.log1p(-p), logit_grid, z_grid)
            yield pd.DataFrame({"i": pdf["i"], "v": pdf["v"], "m": m})

    scored = obs.mapInPandas(scores, "i long, v double, m double")
    extremes = [1, 2, n - 1, n]
    agg = scored.agg(F.sum(F.col("m") * F.col("v")).alias("smx"), F.sum(F.col("m") ** 2).alias("smm"),
                     *[F.max(F.when(F.col("i") == k, F.struct("v", "m"))).alias(f"e{j}")
                       for j, k in enumerate(extremes)]).first()
    if ss <= 0:
        return spark.createDataFrame([(n, None, None, None, n <= 5000, "insufficient")], schema)
    x1, x2, xn1, xn = agg.e0.v, agg.e1.v, agg.e2.v, agg.e3.v
    if n == 3:
        a = math.sqrt(0.5)
        num = a * (xn - x1)
    else:
        m_n, m_n1 = agg.e3.m, agg.e2.m
        a_n, a_n1, phi = dist.sw_extreme_coefficients(n, m_n, m_n1, agg.smm)
        middle = agg.smx - m_n * xn - m_n1 * xn1 - agg.e0.m * x1 - agg.e1.m * x2
        num = middle / math.sqrt(phi) + a_n * (xn - x1) + a_n1 * (xn1 - x2)
    w = min(1.0, num * num / ss)
    p = dist.sw_pvalue(w, n)
    return spark.createDataFrame([(n, w, p, p > 0.05, n <= 5000, "ok")], schema)


# ---------------------------------------------------------------- least squares

class OLSFit:
    """Least-squares fit from centred cross-products computed by Spark."""

    def __init__(self, df: DataFrame, y: str, xs: list[str]):
        self.df, self.y, self.xs = df, y, xs
        cols = [y] + xs
        aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
        for i, a in enumerate(cols):
            for b in cols[i:]:
                aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
        r = df.agg(*aggs).first().asDict()
        self.n = int(r["n"])
        p = len(cols)
        cov = np.zeros((p, p))
        for i, a in enumerate(cols):
            for j in range(i, p):
                v = r[f"c_{a}__{cols[j]}"] or 0.0
                cov[i, j] = cov[j, i] = v * self.n
        means = np.array([r[f"m_{c}"] or 0.0 for c in cols])
        self.tss = cov[0, 0]
        k = len(xs) + 1
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        xtx[0, 0] = self.n
        xtx[0, 1:] = xtx[1:, 0] = self.n * means[1:]
        xtx[1:, 1:] = cov[1:, 1:] + self.n * np.outer(means[1:], means[1:])
        xty[0] = self.n * means[0]
        xty[1:] = cov[1:, 0] + self.n * means[1:] * means[0]
        self.xtx = xtx
        eig = np.linalg.eigvalsh(xtx)
        tol = max(eig.max(), 0) * k * np.finfo(float).eps * 1e3
        self.rank = int(np.sum(eig > tol))
        self.xtx_pinv = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True)
        self.coef = self.xtx_pinv @ xty
        self.eig = eig
        # Residual sum of squares from a second pass over the rows.
        fitted = F.lit(float(self.coef[0]))
        for b, c in zip(self.coef[1:], xs):
            fitted = fitted + F.lit(float(b)) * F.col(c)
        self.resid = (F.col(y) - fitted)
        self.rss = df.agg(F.sum(self.resid * self.resid).alias("s")).first()["s"] or 0.0
        self.df_resid = self.n - self.rank

    def terms(self) -> list[str]:
        return ["const"] + self.xs

    def std_errors(self) -> list[float | None]:
        if self.df_resid <= 0:
            return [None] * len(self.coef)
        sigma2 = self.rss / self.df_resid
        out = []
        for i in range(len(self.coef)):
            v = sigma2 * self.xtx_pinv[i, i]
            out.append(math.sqrt(v) if v > 1e-300 else None)
        return out

    def r_squared(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    def table(self):
        rows = []
        for term, b, se in zip(self.terms(), self.coef, self.std_errors()):
            t = b / se if se else None
            p = dist.t_two_sided(t, self.df_resid) if t is not None else None
            rows.append((term, float(b), None if se is None else float(se),
                         None if t is None else float(t), None if p is None else float(p)))
        return rows


def price_regression(features: DataFrame, minimum: int = 10) -> DataFrame:
    schema = "term string, coef double, p_value double, r_squared double, n bigint, rank int"
    spark = features.sparkSession
    if features.limit(minimum).count() < minimum:
        return spark.createDataFrame([], schema)
    fit = OLSFit(features, "price", ["discount_pct", "rating", "time_norm"])
    r2 = _round_half_up(fit.r_squared(), 4)
    return spark.createDataFrame([(t, b, p, r2, fit.n, fit.rank) for t, b, _, _, p in fit.table()], schema)


def retailer_regression(features: DataFrame) -> DataFrame:
    schema = "term string, coef double, std_err double, t double, p_value double, n bigint, rank int"
    rows = features.filter(F.col("price").isNotNull() & F.col("discount_pct").isNotNull()
                           & F.col("rating").isNotNull())
    fit = OLSFit(rows, "price", ["discount_pct", "rating", "is_amazon", "is_jumia"])
    return features.sparkSession.createDataFrame(
        [(t, b, se, tv, p, fit.n, fit.rank) for t, b, se, tv, p in fit.table()], schema)


def regression_summary(features: DataFrame, y: str, xs: list[str], order_col: str, tiebreak: list[str]) -> DataFrame:
    """Model summary as (section, name, value) rows: coefficients with bounds,
    fit statistics, information criteria and residual diagnostics.

    Residual moments come from one pass; Durbin-Watson uses residuals in
    (order_col, *tiebreak) order via the bucketed previous-row lookup.
    """
    spark = features.sparkSession
    fit = OLSFit(features, y, xs)
    n, k = fit.n, fit.rank
    out = []
    tcrit = dist.t_ppf(0.975, fit.df_resid) if fit.df_resid > 0 else None
    for term, b, se, t, p in fit.table():
        out += [("coefficient", term, "coef", b), ("coefficient", term, "std_err", se),
                ("coefficient", term, "t", t), ("coefficient", term, "p_value", p),
                ("coefficient", term, "ci_low", b - tcrit * se if (se and tcrit) else None),
                ("coefficient", term, "ci_high", b + tcrit * se if (se and tcrit) else None)]
    r2 = fit.r_squared()
    df_model = k - 1
    adj = 1 - (1 - r2) * (n - 1) / fit.df_resid if (r2 is not None and fit.df_resid > 0) else None
    f_stat = ((fit.tss - fit.rss) / df_model) / (fit.rss / fit.df_resid) if (df_model > 0 and fit.df_resid > 0 and fit.rss > 0) else None
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.rss / n) + 1) if fit.rss > 0 else None
    e = fit.resid
    mom = features.agg(F.avg(e).alias("m1")).first()["m1"] or 0.0
    c = e - F.lit(mom)
    mm = features.agg(F.avg(c ** 2).alias("m2"), F.avg(c ** 3).alias("m3"), F.avg(c ** 4).alias("m4")).first()
    skew = mm.m3 / mm.m2 ** 1.5 if mm.m2 else None
    kurt = mm.m4 / mm.m2 ** 2 if mm.m2 else None
    omnibus, omni_p = _omnibus(skew, kurt, n)
    jb = n / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0) if skew is not None else None
    resid_rows = features.select(F.col(order_col), *[F.col(t) for t in tiebreak], e.alias("__e")) \
        .filter(F.col(order_col).isNotNull())
    lagged = previous_row(resid_rows, [], order_col, tiebreak, ["__e"])
    dw_parts = lagged.agg(F.sum((F.col("__e") - F.col("prev___e")) ** 2).alias("num"),
                          F.sum(F.col("__e") ** 2).alias("den")).first()
    dw = dw_parts.num / dw_parts.den if dw_parts.den else None
    cond = math.sqrt(fit.eig.max() / fit.eig.min()) if fit.eig.min() > 0 else None
    out += [("model", "", "n", float(n)), ("model", "", "rank", float(k)),
            ("model", "", "df_model", float(df_model)), ("model", "", "df_resid", float(fit.df_resid)),
            ("model", "", "r_squared", r2), ("model", "", "adj_r_squared", adj),
            ("model", "", "f_statistic", f_stat),
            ("model", "", "f_p_value", dist.f_sf(f_stat, df_model, fit.df_resid) if f_stat is not None else None),
            ("model", "", "log_likelihood", llf),
            ("model", "", "aic", -2 * llf + 2 * k if llf is not None else None),
            ("model", "", "bic", -2 * llf + k * math.log(n) if llf is not None else None),
            ("model", "", "condition_number", cond),
            ("residuals", "", "skew", skew), ("residuals", "", "kurtosis", kurt),
            ("residuals", "", "omnibus", omnibus), ("residuals", "", "omnibus_p_value", omni_p),
            ("residuals", "", "jarque_bera", jb),
            ("residuals", "", "jarque_bera_p_value", math.exp(-jb / 2) if jb is not None else None),
            ("residuals", "", "durbin_watson", dw)]
    clean = [(s, nm, st, None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
             for s, nm, st, v in out]
    return spark.createDataFrame(clean, "section string, term string, statistic string, value double")


def _omnibus(skew, kurt, n):
    """D'Agostino-Pearson K^2 from sample skewness and (Pearson) kurtosis."""
    if skew is None or kurt is None or n < 8:
        return None, None
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    y = y if y != 0 else 1e-300
    zs = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurt - e) / math.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + math.sqrt(1 + 4.0 / sqrtbeta1 ** 2))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    term2 = math.copysign(abs((1 - 2 / a) / denom) ** (1 / 3.0), denom) if denom != 0 else float("nan")
    zk = (term1 - term2) / math.sqrt(2 / (9.0 * a))
    k2 = zs * zs + zk * zk
    return k2, math.exp(-k2 / 2)


# ---------------------------------------------------------------- distributions of values

def iqr_outliers(df: DataFrame, value: str, key: str, k: float = 1.5) -> DataFrame:
    found = group_quantiles(df, value, [], [0.25, 0.75]).first()
    if not found:
        return df.sparkSession.createDataFrame([], f"{key} string, {value} double, low_fence double, high_fence double")
    q1, q3 = found.q
    lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    return (df.filter((F.col(value) < lo) | (F.col(value) > hi))
            .select(key, value, F.lit(lo).alias("low_fence"), F.lit(hi).alias("high_fence")))


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Exact equal-width histogram; the last bin is closed; empty bins kept."""
    spark = values.sparkSession
    v = values.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    b = v.agg(F.min("v").alias("m"), F.max("v").alias("M")).first()
    schema = "bin int, low double, high double, count bigint"
    if b.m is None:
        return spark.createDataFrame([], schema)
    m, big_m = b.m, b.M
    w = (big_m - m) / bins
    idx = F.lit(0) if w == 0 else F.least(F.floor((F.col("v") - F.lit(m)) / F.lit(w)), F.lit(bins - 1))
    counts = v.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    # The bin table has ``bins`` rows (a parameter), so it is broadcast.
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (F.broadcast(grid).join(counts, "bin", "left")
            .select("bin", (F.lit(m) + F.col("bin") * F.lit(w)).alias("low"),
                    (F.lit(m) + (F.col("bin") + 1) * F.lit(w)).alias("high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def box_summary(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group."""
    v = df.filter(F.col(value).isNotNull())
    q = group_quantiles(v, value, [group], QUARTILES).select(
        group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    joined = join_small(v.select(group, value), q, [group])
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    x = F.col(value)
    wh = (joined.groupBy(group)
          .agg(F.min(F.when(x >= lo, x)).alias("lower_whisker"), F.max(F.when(x <= hi, x)).alias("upper_whisker")))
    out = join_small(q, wh, [group])
    joined2 = join_small(v.select(group, value), wh, [group])
    outs = (joined2.groupBy(group)
            .agg(F.count_if((x < F.col("lower_whisker")) | (x > F.col("upper_whisker"))).alias("outliers")))
    return join_small(out, outs, [group]).select(group, "n", "q1", "median", "q3", "lower_whisker",
                                                 "upper_whisker", F.coalesce("outliers", F.lit(0)).alias("outliers"))


def density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian KDE on an even grid with Scott's bandwidth s * n^(-1/5).

    Values are first collapsed to (value, count); each distinct value then
    adds its weighted kernel to every grid point, summed map-side.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double"
    v = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    s = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
              F.min("v").alias("m"), F.max("v").alias("M")).first()
    if s.n < 2 or not s.sd:
        return spark.createDataFrame([], schema)
    h = s.sd * s.n ** (-0.2)
    step = (s.M - s.m) / (points - 1)
    grid = F.array(*[F.lit(s.m + i * step) for i in range(points)])
    norm = 1.0 / (h * math.sqrt(2 * math.pi) * s.n)
    counted = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    contrib = counted.select(F.posexplode(F.transform(
        grid, lambda x: F.col("c") * F.exp(-F.pow((x - F.col("v")) / F.lit(h), 2) / 2))).alias("point", "k"))
    return (contrib.groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density"))
            .select(F.col("point").cast("int").alias("point"),
                    (F.lit(s.m) + F.col("point") * F.lit(step)).alias("x"), "density")
            .orderBy("point"))
