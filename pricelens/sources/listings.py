"""Crawl output files: reading them under a declared schema and writing them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pricelens.operators.common import ordered_position
from pricelens.schemas import LISTING_RECORD, LISTING_TEXT_FIELDS


def read_listings(spark: SparkSession, paths: list[str] | str, multiline: bool = False) -> DataFrame:
    """Listing records from JSON files (JSON lines, or one array per file with
    ``multiline``), all fields as text, never inferred.

    Each record gets feed_file (its path) and record_no (its position in the
    file). A corrupt line becomes a record with NULL fields rather than
    failing the read.
    """
    reader = spark.read.schema(LISTING_RECORD).option("mode", "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", True)
    df = reader.json(paths if isinstance(paths, list) else [paths])
    df = df.select("*", F.col("_metadata.file_path").alias("feed_file"),
                   F.monotonically_increasing_id().alias("__seq"))
    # Scan order is file order, and a file's splits are numbered in offset
    # order; the split index (the id's upper bits) is a natural bounded block.
    numbered = ordered_position(df, "feed_file", "__seq", block=1 << 33, within_file=True)
    return numbered.select("feed_file", F.col("position").alias("record_no"), *LISTING_TEXT_FIELDS)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Folders listed and files read inside go to few tasks with hundreds of them each.

    Spark's own settings give each folder a task, and files of a few kilobytes
    one to every 32; starting these tasks takes longer than their work.
    """
    values = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
              "spark.sql.files.openCostInBytes": "256k"}
    before = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_crawl_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON array file under ``folder``: ``feed_file`` (its path from there) and ``records``, NULL for a broken file.

    A file that is cut off or isn't an array is broken as a whole. One without
    any content, or that goes while others are read, is passed over. All fields
    are text.
    """
    files = (spark.read.option("wholetext", True).option("recursiveFileLookup", True).option("ignoreMissingFiles", True).text(folder)
             .select("value", F.col("_metadata.file_path").alias("path")))
    inside = re.sub(r"^\w+:/+", "/", folder).rstrip("/") + "/"
    feed_file = F.url_decode(F.replace(F.substring(F.col("path"), F.instr("path", inside) + len(inside), F.length("path")), F.lit("+"), F.lit("%2B")))
    is_array = F.col("value").rlike(r"(?s)^\s*\[.*\]\s*$")
    return files.select(feed_file.alias("feed_file"), F.when(is_array, F.from_json("value", ArrayType(LISTING_RECORD))).alias("records"))


def write_listings(df: DataFrame, path: str) -> DataFrame:
    """One UTF-8 JSON-lines output per retailer (folder ``retailer=<source>``),
    replacing the previous outputs. Records keep their own ``source`` field,
    so they read back through ``read_listings`` unchanged."""
    (df.withColumn("retailer", F.coalesce(F.col("source"), F.lit("unknown")))
     .write.mode("overwrite").partitionBy("retailer").option("encoding", "UTF-8")
     .option("ignoreNullFields", False).json(path))
    return read_listings(df.sparkSession, f"{path}/*/*.json")


def load_raw(spark: SparkSession, paths: list[str] | str, table_path: str) -> DataFrame:
    """Load newline-delimited JSON under the eleven-column raw schema and
    replace the table at ``table_path`` with it."""
    from pricelens.schemas import RAW
    from pricelens.sources.sinks import write_table
    df = spark.read.schema(RAW).option("mode", "PERMISSIVE").json(paths if isinstance(paths, list) else [paths])
    return write_table(df, table_path)


def read_csv_assets(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every CSV file of ``folder`` (with a header row) under ``schema``; the
    ``dataset`` column names each row's file by its stem."""
    df = spark.read.schema(schema).option("header", True).csv(f"{folder.rstrip('/')}/*.csv")
    return df.withColumn("dataset", F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1))
