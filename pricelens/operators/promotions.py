"""Promotions over time: runs of observed instants at which a product was marked down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MICROS = 3_600_000_000


def _instants(history: DataFrame) -> DataFrame:
    """One row per product and observed instant: whether it is marked down, its lowest such price and largest discount."""
    marked_down = F.col("old_price") > F.col("price")
    return history.filter(F.col("scraped_at").isNotNull()).groupBy("product_id", "scraped_at").agg(
        F.count_if(marked_down).cast("boolean").alias("promoted"), F.min(F.when(marked_down, F.col("price"))).alias("lowest_price"),
        F.max(F.when(marked_down, 100 * (F.col("old_price") - F.col("price")) / F.col("old_price"))).alias("max_discount_pct")
    ).withColumn("block", F.floor(F.unix_micros("scraped_at") / BLOCK_MICROS))


def promotion_periods(history: DataFrame) -> DataFrame:
    """Every promotion of every product, a longest run of observed instants with a markdown from a higher price.

    ``ended_at`` is the first observation after the promotion, NULL while it
    lasts. Repeated rows change nothing. A product's instants are put into runs
    by the hour, so that one with most of all rows isn't ordered in one task.
    Runs that reach the end of an hour are then joined with those of the next
    hours; at most two runs of an hour take part in that.
    """
    instants = _instants(history)
    inside = Window.partitionBy("product_id", "block").orderBy("scraped_at")
    starts = F.col("promoted") & ~F.coalesce(F.lag("promoted").over(inside), F.lit(False))
    runs = (instants.withColumns({"starts": starts.cast("int"), "following": F.lead("scraped_at").over(inside),
                                  "first": F.row_number().over(inside) == 1})
            .withColumn("run", F.sum("starts").over(inside)).filter("promoted")
            .groupBy("product_id", "block", "run").agg(
                F.min("scraped_at").alias("started_at"), F.max("scraped_at").alias("last_seen_at"),
                F.max_by("following", "scraped_at").alias("ended_at"), F.count("*").alias("instants"), F.min("lowest_price").alias("lowest_price"),
                F.max("max_discount_pct").alias("max_discount_pct"), F.max("first").alias("opens")))

    # One row per product and hour with observations.
    by_block = Window.partitionBy("product_id").orderBy("block")
    blocks = instants.groupBy("product_id", "block").agg(
        F.min("scraped_at").alias("begins"), F.min_by("promoted", "scraped_at").alias("begins_promoted"),
        F.max_by("promoted", "scraped_at").alias("ends_promoted"))
    beside = blocks.select("product_id", "block", F.lead("begins").over(by_block).alias("next_begins"),
                           F.coalesce(F.lead("begins_promoted").over(by_block), F.lit(False)).alias("goes_on"),
                           F.coalesce(F.lag("ends_promoted").over(by_block), F.lit(False)).alias("went_on"))
    placed = runs.join(beside, ["product_id", "block"]).withColumns({
        "continues": F.col("opens") & F.col("went_on"), "is_continued": F.col("ended_at").isNull() & F.col("goes_on")})
    placed = placed.withColumn("ended_at", F.coalesce("ended_at", "next_begins"))

    columns = ["product_id", "started_at", "last_seen_at", "ended_at", "instants", "lowest_price", "max_discount_pct"]
    at_edge = F.col("continues") | F.col("is_continued")
    in_order = Window.partitionBy("product_id").orderBy("started_at")
    joined = (placed.filter(at_edge).withColumn("whole", F.sum((~F.col("continues")).cast("int")).over(in_order))
              .groupBy("product_id", "whole").agg(
                  F.min("started_at").alias("started_at"), F.max("last_seen_at").alias("last_seen_at"),
                  F.max_by("ended_at", "started_at").alias("ended_at"), F.sum("instants").alias("instants"),
                  F.min("lowest_price").alias("lowest_price"), F.max("max_discount_pct").alias("max_discount_pct")))
    return placed.filter(~at_edge).select(*columns).union(joined.select(*columns))
