"""Aggregate tables and marts over cleaned rows, the history and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import round_half_up
from pricelens.operators.common import join_small
from pricelens.operators.quantiles import group_quantiles


def _with_median(groups: DataFrame, rows: DataFrame, by: list[str]) -> DataFrame:
    """``groups``, one row for each combination of ``by``, with the median price of its ``rows``."""
    medians = group_quantiles(rows, "price", by, [0.5]).select(*by, F.col("q")[0].alias("median"))
    return join_small(groups, medians, by)


def source_category_summary(cleaned: DataFrame) -> DataFrame:
    """Per source and stored category: counts, rounded price statistics, last date."""
    return (cleaned.groupBy("source", "category")
            .agg(F.count(F.lit(1)).alias("total_products"),
                 round_half_up(F.avg("price")).alias("avg_price"),
                 round_half_up(F.min("price")).alias("min_price"),
                 round_half_up(F.max("price")).alias("max_price"),
                 round_half_up(F.avg("discount_pct")).alias("avg_discount"),
                 round_half_up(F.avg("rating")).alias("avg_rating"),
                 F.to_date(F.max("scraped_at")).alias("last_scraped_date")))


def daily_price_trends(df: DataFrame) -> DataFrame:
    """Mean price per UTC day, source and category, rounded to 2 places."""
    return (df.groupBy(F.to_date("scraped_at").alias("date"), "source", "category")
            .agg(round_half_up(F.avg("price")).alias("daily_avg_price")))


def daily_history_trends(history: DataFrame) -> DataFrame:
    """Daily mean price and observation count over the full history."""
    return (history.filter(F.col("scraped_at").isNotNull())
            .groupBy(F.to_date("scraped_at").alias("date"), "source", "category")
            .agg(round_half_up(F.avg("price")).alias("daily_avg_price"),
                 F.count(F.lit(1)).alias("observations")))


def source_trends(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy(F.to_date("scraped_at").alias("date"), "source")
            .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("volume"))
            .orderBy(F.col("date").asc_nulls_first(), F.col("source").asc_nulls_first()))


def volatility(cleaned: DataFrame) -> DataFrame:
    sd, mean = F.stddev_samp("price"), F.avg("price")
    return (cleaned.groupBy("source", "category")
            .agg(round_half_up(sd).alias("price_stddev"), round_half_up(mean).alias("mean_price"),
                 F.round(F.try_divide(sd, F.when(mean != 0, mean)), 4).alias("volatility_index"),
                 (F.max("price") - F.min("price")).alias("price_range")))


def retailer_comparison(cleaned: DataFrame) -> DataFrame:
    """As written: one row per distinct price in a (source, category) group with
    the group's median of distinct prices."""
    per_price = (cleaned.groupBy("source", "category", "price")
                 .agg(F.count(F.lit(1)).alias("volume")))
    return _with_median(per_price, per_price, ["source", "category"]).select(
        "source", "category", "price", "volume", round_half_up(F.col("price")).alias("avg_price"),
        round_half_up(F.col("median")).alias("median_price"))


def retailer_comparison_by_group(cleaned: DataFrame) -> DataFrame:
    by = ["source", "category"]
    groups = cleaned.groupBy(*by).agg(F.count(F.lit(1)).alias("volume"), round_half_up(F.avg("price")).alias("avg_price"))
    return _with_median(groups, cleaned, by).select(*by, "volume", "avg_price", round_half_up(F.col("median")).alias("median_price"))


def analysis_features(cleaned: DataFrame,
                      flag_sources: tuple[str, str] = ("globalmart.example", "souk.example")) -> DataFrame:
    """Cleaned rows with price and discount plus 0/1 retailer indicators:
    ``is_amazon`` marks the first of ``flag_sources``, ``is_jumia`` the second
    (exact match, so a short label does not count)."""
    amazon, jumia = flag_sources
    return (cleaned.filter(F.col("price").isNotNull() & F.col("discount_pct").isNotNull())
            .select("product_id", "name", "category", "source", "price", "discount_pct", "rating",
                    F.when(F.col("source") == amazon, 1).otherwise(0).cast("long").alias("is_amazon"),
                    F.when(F.col("source") == jumia, 1).otherwise(0).cast("long").alias("is_jumia")))


def market_stats(catalog: DataFrame) -> DataFrame:
    return catalog.agg(
        F.coalesce(round_half_up(F.avg("price")), F.lit(0.0)).alias("avg_price"),
        F.coalesce(round_half_up(F.avg("discount_pct")), F.lit(0.0)).alias("avg_discount"),
        F.count_distinct("name").alias("total_products"),
        F.count_distinct("source").alias("total_sources"))


def by_category(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy(F.col("virtual_category").alias("category"))
            .agg(F.count_distinct("name").alias("count"), F.avg("price").alias("avg_price"))
            .orderBy(F.col("count").desc(), F.col("category").asc()))


def descriptive(catalog: DataFrame) -> DataFrame:
    by = ["source", "category"]
    rows = catalog.filter(F.col("source").isNotNull()).select("source", F.col("virtual_category").alias("category"), "price")
    groups = rows.groupBy(*by).agg(F.avg("price").alias("mean"), F.stddev_samp("price").alias("std"), F.count(F.lit(1)).alias("count"))
    return _with_median(groups, rows, by).select(*by, "mean", "median", "std", "count")


def distinct_product_counts(catalog: DataFrame) -> DataFrame:
    """Distinct (name, source) pairs overall; distinct names per source and per
    display category. NULL parts count as values."""
    pairs = catalog.select("name", "source", "virtual_category").distinct()
    overall = (pairs.select("name", "source").distinct()
               .agg(F.count(F.lit(1)).alias("products"))
               .select(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group_value"),
                       "products"))
    by_source = (pairs.select("source", "name").distinct().groupBy("source")
                 .agg(F.count(F.lit(1)).alias("products"))
                 .select(F.lit("source").alias("grouping"), F.col("source").alias("group_value"),
                         "products"))
    by_cat = (pairs.select("virtual_category", "name").distinct().groupBy("virtual_category")
              .agg(F.count(F.lit(1)).alias("products"))
              .select(F.lit("category").alias("grouping"),
                      F.col("virtual_category").alias("group_value"), "products"))
    return overall.unionByName(by_source).unionByName(by_cat)


def source_rollup(catalog: DataFrame) -> DataFrame:
    sd, mean = F.stddev_samp("price"), F.avg("price")
    groups = catalog.groupBy("source").agg(
        F.count(F.lit(1)).alias("count"), mean.alias("mean"), sd.alias("std"), F.min("price").alias("min"), F.max("price").alias("max"),
        F.try_divide(100 * sd, F.when(mean != 0, mean)).alias("cv_pct"))
    return _with_median(groups, catalog, ["source"]).select("source", "count", "mean", "median", "std", "min", "max", "cv_pct")


def market_share(catalog: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    counts = catalog.groupBy("source").agg(F.count(F.lit(1)).alias("listings"))
    # One row per source: a global window over these few aggregated rows.
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select("source", "listings", (100.0 * F.col("listings") / total).alias("share_pct"))


def price_matrix(catalog: DataFrame, sources: list[str]) -> DataFrame:
    """Mean price per display category and listed source, whole dirhams, 0 if empty.

    A pivot over the listed sources gives every pair without a cross join.
    """
    if not sources:
        return catalog.sparkSession.createDataFrame([], "category string, source string, mean_price bigint")
    wide = (catalog.groupBy(F.col("virtual_category").alias("category"))
            .pivot("source", sources).agg(F.avg("price")))
    cols = [F.col(f"`{s}`") for s in sources]
    long = wide.unpivot("category", cols, "source", "mean")
    long = long.select("category", "source", F.coalesce(F.round("mean", 0), F.lit(0)).cast("long")
                       .alias("mean_price"))
    # unpivot names the source by its column name; map back to the value
    mapping = F.create_map(*[x for s in sources for x in (F.lit(f"`{s}`"), F.lit(s))])
    return long.select("category", F.coalesce(mapping[F.col("source")], F.col("source")).alias("source"),
                       "mean_price")


def source_residuals(catalog: DataFrame) -> DataFrame:
    """Price minus the mean price of its source (NULL source is its own group)."""
    means = catalog.groupBy("source").agg(F.avg("price").alias("__mean"))
    return (join_small(catalog.select("product_id", "source", "price"), means, ["source"])
            .select("product_id", "source", "price", (F.col("price") - F.col("__mean")).alias("residual")))
