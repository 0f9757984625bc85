"""Do groups differ in the level and the spread of a value, and which ones from which?"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import distributions as dist
from pricelens.operators.common import join_small, stored
from pricelens.operators.quantiles import group_quantiles
from pricelens.operators.stats import anova_totals, group_moments, group_pairs, pooled_t, value_ranks

SCHEMA = "test string, group_a string, group_b string, statistic double, p_value double, p_adjusted double"


def _kruskal_wallis(rows: DataFrame) -> tuple[float, float]:
    """H from mid-ranks, corrected for ties, and its p; (0, 1) where undefined."""
    ranks = stored(value_ranks(rows, "value").select("v", "c", (F.col("below") + (F.col("c") + 1) / 2.0).alias("rank")), "value-ranks")
    total = ranks.agg(F.sum("c").alias("n"), F.sum(F.col("c").cast("double") ** 3 - F.col("c")).alias("ties")).first()
    n = total.n or 0
    per_group = rows.groupBy("g", F.col("value").alias("v")).agg(F.count("*").alias("times")).join(ranks, "v").groupBy("g").agg(
        F.sum("times").alias("n"), (F.sum(F.col("times") * F.col("rank")) / F.sum("times")).alias("rank"))
    spread = per_group.agg(F.count("*").alias("k"), F.sum(F.col("n") * (F.col("rank") - (n + 1) / 2.0) ** 2).alias("between")).first()
    untied = 1 - total.ties / (float(n) ** 3 - n) if n > 1 else 0.0
    if spread.k < 2 or untied <= 0:
        return 0.0, 1.0
    h = 12.0 * spread.between / (n * (n + 1.0)) / untied
    return h, dist.chi2_sf(h, spread.k - 1)


def _t_tests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        tests = [pooled_t(*moments) or (0.0, 1.0) for moments in zip(*[pairs[c] for c in ("n1", "mean1", "var1", "n2", "mean2", "var2")])]
        yield pd.DataFrame({"group_a": pairs["g1"], "group_b": pairs["g2"], "statistic": [t for t, _ in tests], "p_value": [p for _, p in tests]})


def _holm(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``p_adjusted``, Holm's correction of their p values. It orders all pairs of groups, not rows."""
    in_order = Window.orderBy("p_value", "group_a", "group_b")
    left = F.count("*").over(Window.partitionBy()) - F.row_number().over(in_order) + 1
    return pairs.withColumn("scaled", left * F.col("p_value")).withColumn(
        "p_adjusted", F.least(F.max("scaled").over(in_order), F.lit(1.0))).drop("scaled")


def difference_tests(df: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal-Wallis and Levene tests over all groups, and t-tests of every pair with Holm's correction.

    Groups need more than one value; NULL is no group. Levene's test compares
    distances from the group's median. An undefined test has statistic 0 and
    p 1. Only sums over groups reach the driver.
    """
    rows = df.filter(F.col(value).isNotNull() & F.col(group).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("value"))
    groups = stored(group_moments(rows, "value", "g").filter("n > 1"), "group-moments")
    rows = rows.join(groups.select("g"), "g", "left_semi")
    medians = group_quantiles(rows, "value", ["g"], [0.5]).select("g", F.col("q")[0].alias("median"))
    distances = join_small(rows, medians, ["g"]).select("g", F.abs(F.col("value") - F.col("median")).alias("value"))
    levene = anova_totals(stored(group_moments(distances, "value", "g"), "group-moments"))[2]
    h, h_p = _kruskal_wallis(rows)
    f, f_p = (levene.f, levene.p) if levene and levene.f is not None else (0.0, 1.0)
    overall = df.sparkSession.createDataFrame([("kruskal_wallis", None, None, h, h_p, h_p), ("levene", None, None, f, f_p, f_p)], SCHEMA)
    pairs = group_pairs(groups).mapInPandas(_t_tests, "group_a string, group_b string, statistic double, p_value double")
    return overall.union(_holm(pairs).select(F.lit("t_test").alias("test"), "group_a", "group_b", "statistic", "p_value", "p_adjusted"))
