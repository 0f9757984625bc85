"""Pricing indicators per retailer and category over days, weeks, 30 days and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.common import stored
from pricelens.operators.quantiles import CountedValues

CELL = ["source", "category", "date"]
LENGTHS = {"day": 1, "7d": 7, "30d": 30}


def _periods(days: DataFrame) -> DataFrame:
    """Which dates (cell) make up each period (group): those that end on a date with rows, and whole months.

    ``days`` has one row per retailer, category and date, so all of this stays small.
    """
    cell = F.struct(*CELL).alias("cell")

    def ending(grain: str, end: Column) -> Column:
        return F.struct(F.lit(grain).alias("grain"), end.alias("period_end"), "source", "category").alias("group")

    present = days.select(F.struct(*CELL).alias("last"))
    periods = days.select(cell, ending("month", F.last_day("date")))
    for grain, length in LENGTHS.items():
        ends = days.select("*", F.explode(F.sequence("date", F.date_add("date", length - 1))).alias("end"))
        with_rows = ends.withColumn("last", F.struct("source", "category", F.col("end").alias("date"))).join(present, "last", "left_semi")
        periods = periods.union(with_rows.select(cell, ending(grain, F.col("end"))))
    return periods


def price_kpis(staged: DataFrame, kept: Column, k: float = 1.5) -> DataFrame:
    """One row per grain ('day', '7d', '30d', 'month'), end of the period, source and category.

    ``observations`` counts all rows with a time and ``missing_pct`` those that
    aren't ``kept`` as valid prices. The others are over valid prices:
    ``avg_price``, ``volatility`` (standard deviation / mean), ``discount_rate``
    (mean share taken off marked-down prices) and ``outliers``, prices beyond
    ``k`` interquartile ranges of the period's own quartiles. A figure without
    enough values is NULL; ``outliers`` is then 0. NULL is a source of its own.

    Rows are summed up by day once; overlapping periods share these sums and
    the counts of prices by narrow ranges.
    """
    valid = F.coalesce(kept, F.lit(False))
    rows = staged.filter(F.col("scraped_at").isNotNull()).select(
        "source", "category", F.to_date("scraped_at").alias("date"), F.when(valid, F.col("price")).alias("price"),
        F.when(valid & (F.col("old_price") > F.col("price")), (F.col("old_price") - F.col("price")) / F.col("old_price")).alias("off"))
    days = stored(rows.groupBy(*CELL).agg(
        F.count("*").alias("rows"), F.count("price").alias("n"), F.avg("price").alias("mean"),
        (F.var_pop("price") * F.count("price")).alias("squares"), F.sum("off").alias("off"), F.count("off").alias("offs")), "kpi-days")
    periods = stored(_periods(days), "kpi-periods")

    in_period = days.withColumn("cell", F.struct(*CELL)).join(periods, "cell")
    mean = F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy("group")) / F.nullif(F.sum("n").over(Window.partitionBy("group")), F.lit(0))
    squares = F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("avg_price")) ** 2)
    n = F.sum("n")
    sums = in_period.withColumn("avg_price", mean).groupBy("group", "avg_price").agg(
        F.sum("rows").alias("observations"), (100 * (F.sum("rows") - n) / F.sum("rows")).alias("missing_pct"),
        F.when(n > 1, F.sqrt(squares / F.greatest(n - 1, F.lit(1))) / F.col("avg_price")).alias("volatility"),
        (F.sum("off") / F.nullif(F.sum("offs"), F.lit(0))).alias("discount_rate"))

    counted = CountedValues(rows, "price", CELL, periods)
    low, high = F.col("q")[0], F.col("q")[1]
    fences = stored(counted.quantiles([0.25, 0.75]).select(
        "group", (low - k * (high - low)).alias("low"), (high + k * (high - low)).alias("high")), "kpi-fences")
    return sums.join(counted.count_outside(fences), "group", "left").select(
        "group.grain", "group.period_end", "group.source", "group.category", "observations", "missing_pct", "avg_price", "volatility",
        "discount_rate", F.coalesce("outside", F.lit(0)).alias("outliers"))
