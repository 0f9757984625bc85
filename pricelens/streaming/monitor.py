"""Streaming monitor of each retailer's observations by the day they were scraped.

A row equal to an earlier one in everything but its load time is a repeat, and
the same observation may be loaded again at any time. Spark's streaming state
therefore remembers a digest of every observation for good. Each micro-batch
writes what it adds to each day, under its batch id, and the table of results so
far; a repeated batch overwrites both.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.schemas import PRICE_OBSERVATIONS
from pricelens.session import ensure_utc

DAY = ["source", "date"]
RESULT_SCHEMA = ("source string, date date, observations bigint, repeats bigint, missing_pct double, avg_price double, "
                 "volatility double, batch_id long")
STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in executor memory."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def _digest() -> Column:
    """The same for rows that are equal in all columns but the load time; NULL equals NULL and NaN equals NaN."""
    fields = []
    for field in PRICE_OBSERVATIONS.fields:
        column = F.col(field.name)
        if field.dataType.typeName() == "double":
            column = column + 0.0  # -0.0 is 0.0
        elif field.dataType.typeName() == "timestamp":
            column = F.unix_micros(column)
        if field.name != "loaded_at":
            fields.append(column.alias(field.name))
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def _added(batch: DataFrame) -> DataFrame:
    """What a batch of all rows and of first sightings adds to each day."""
    first, price = F.col("first"), F.when(F.col("first") & (F.col("price") > 0) & ~F.isnan("price"), F.col("price"))
    return batch.groupBy(*DAY).agg(
        F.count_if(~first).alias("rows"), F.count_if(first).alias("observations"), F.count(price).alias("n"),
        F.coalesce(F.avg(price), F.lit(0.0)).alias("mean"), F.coalesce(F.var_pop(price) * F.count(price), F.lit(0.0)).alias("squares"))


def _results(added: DataFrame) -> DataFrame:
    """Every day's figures from what all batches added to it."""
    day = Window.partitionBy(*DAY)
    n = F.sum("n")
    mean = F.sum(F.col("n") * F.col("mean")).over(day) / F.nullif(n.over(day), F.lit(0))
    squares = F.sum(F.col("squares") + F.col("n") * (F.col("mean") - F.col("avg_price")) ** 2)
    return added.withColumn("avg_price", mean).groupBy(*DAY, "avg_price").agg(
        F.sum("observations").alias("observations"), (F.sum("rows") - F.sum("observations")).alias("repeats"),
        (100 * (F.sum("observations") - n) / F.sum("observations")).alias("missing_pct"),
        F.when(n > 1, F.sqrt(squares / F.greatest(n - 1, F.lit(1))) / F.col("avg_price")).alias("volatility")
    ).select(*DAY, "observations", "repeats", "missing_pct", "avg_price", "volatility")


def _process(output_dir: str, state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        _added(batch).write.mode("overwrite").parquet(f"{state_dir}/added/batch-{batch_id:09d}")
        so_far = spark.read.parquet(*[f"{state_dir}/added/batch-{i:09d}" for i in range(batch_id + 1)])
        _results(so_far).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")
    return handle


def run_monitor(spark: SparkSession, landing_dir: str, output_dir: str, state_dir: str, files_per_trigger: int | None = None) -> None:
    """Process all arrived observation files and bring the daily table in ``output_dir`` up to date."""
    ensure_utc(spark)
    reader = spark.readStream.schema(PRICE_OBSERVATIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = reader.parquet(landing_dir).filter(F.col("scraped_at").isNotNull()).select(
        "source", F.to_date("scraped_at").alias("date"), "price", _digest().alias("digest"))
    sightings = rows.dropDuplicates(["digest"]).withColumn("first", F.lit(True))
    everything = rows.withColumn("first", F.lit(False)).union(sightings).drop("digest")
    with _state_on_disk(spark):
        query = (everything.writeStream.foreachBatch(_process(output_dir, state_dir))
                 .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()


def read_monitor(spark: SparkSession, output_dir: str) -> DataFrame:
    """The daily table as the last batch left it."""
    table = spark.read.schema(RESULT_SCHEMA).parquet(output_dir)
    return table.filter(F.col("batch_id") == table.agg(F.max("batch_id")).first()[0]).drop("batch_id")
