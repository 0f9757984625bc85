"""Image repair jobs over cleaned products and exported image references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import images
from pricelens.plans.inputs import Inputs
from pricelens.sources import sinks


def build_image_lookup(spark: SparkSession, data_dir: str, key_len: int = 500) -> DataFrame:
    return images.build_image_lookup(Inputs(spark, data_dir).table("image_refs"), key_len)


def repair_stored_images(inputs: Inputs) -> dict[str, int]:
    """Put looked-up images into the stored cleaned table; returns how many rows matched and how many didn't."""
    name = inputs.stored_cleaned()
    repaired = images.merge_images(inputs.spark.table(name), images.build_image_lookup(inputs.table("image_refs"), 500), 500)
    seen = Observation("repaired")
    counts = [F.count_if("updated").alias("matched"), F.count_if(~F.col("updated")).alias("unmatched")]
    sinks.replace_table(repaired.observe(seen, *counts).drop("updated"), name)
    return seen.get


def repair_product_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put looked-up images into the stored cleaned table; returns what changes for the observed products."""
    inputs = Inputs(spark, data_dir)
    sinks.report(spark, "repair_product_images", [("images", repair_stored_images(inputs))])
    lookup = images.build_image_lookup(inputs.table("image_refs"), 500)
    return images.merge_images(inputs.cleaned, lookup, 500).select("product_id", "name", "source", "image_url", "updated")


def merge_report(repaired: DataFrame) -> DataFrame:
    """Matched and unmatched row counts of a repair."""
    return repaired.agg(F.count_if("updated").alias("matched"), F.count_if(~F.col("updated")).alias("unmatched"))


def join_images(spark: SparkSession, data_dir: str, matched_only: bool = False) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return images.join_images(inputs.cleaned, inputs.table("image_refs"), matched_only)


def match_by_name(spark: SparkSession, data_dir: str, key_len: int = 200) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return images.match_by_name(inputs.cleaned, inputs.table("image_refs"), key_len)


def matched_names(spark: SparkSession, data_dir: str, key_len: int = 300,
                  sources: list[str] | None = None) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return images.matched_names(inputs.cleaned, inputs.table("image_refs"), key_len, sources)


def add_image_column(spark: SparkSession, data_dir: str, column: str = "image_url",
                     dtype: str = "string") -> DataFrame:
    """Store the raw table if it isn't yet, then add the column to it."""
    inputs = Inputs(spark, data_dir)
    name = f"observations_{inputs.cleaned_name}"
    if not spark.catalog.tableExists(name):
        sinks.replace_table(inputs.table("price_observations"), name)
    return sinks.add_column(spark, name, column, dtype)


def image_merge_report(spark: SparkSession, data_dir: str, key_len: int = 500) -> DataFrame:
    """Matched and unmatched cleaned rows of an image repair, without writing it."""
    inputs = Inputs(spark, data_dir)
    lookup = images.build_image_lookup(inputs.table("image_refs"), key_len)
    return merge_report(images.merge_images(inputs.cleaned, lookup, key_len))
