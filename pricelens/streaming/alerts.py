"""Streaming price-change alerts.

Observations arrive in the order of (loaded_at, scraped_at, url, price). One is
accepted if it was scraped later than all of its product that arrived before;
others are skipped. An accepted price is compared with the one accepted before.

Each micro-batch reads the last accepted price of its products, finds the
accepted rows with running maxima, and writes its alerts and the new last prices
under its batch id. A batch that is repeated after a stop overwrites what it
wrote, so alerts are neither lost nor doubled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.common import previous_row
from pricelens.operators.prepare import price_history, stage_prices
from pricelens.schemas import D, PRICE_OBSERVATIONS, S, TS, struct
from pricelens.session import ensure_utc
from pricelens.streaming.state import KeptRows

ALERT_SCHEMA = ("product_id string, name string, source string, scraped_at timestamp, price double, "
                "previous_price double, previous_at timestamp, change_pct double")
STATE_SCHEMA = struct(("product_id", S), ("scraped_at", TS), ("price", D))


def accepted_rows(arrivals: DataFrame, last: DataFrame) -> DataFrame:
    """The rows of ``arrivals`` that are scraped later than all earlier ones of their product and its row in ``last``.

    Earlier arrivals are looked through by hours of loading, so that a product
    with most of the rows isn't ordered in one task.
    """
    hour = F.date_trunc("hour", "loaded_at")
    inside = Window.partitionBy("product_id", "__hour").orderBy(*[F.col(c).asc_nulls_last() for c in ("loaded_at", "scraped_at", "url", "price")])
    rows = arrivals.withColumn("__hour", hour).withColumn(
        "__seen", F.max("scraped_at").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    before = Window.partitionBy("__product").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    hours = arrivals.groupBy(F.col("product_id").alias("__product"), hour.alias("__at")).agg(F.max("scraped_at").alias("latest"))
    hours = hours.select("__product", "__at", F.max("latest").over(before).alias("__earlier"))
    known = last.select(F.col("product_id").alias("__known"), F.col("scraped_at").alias("__last"))
    placed = rows.join(hours, (F.col("product_id") == F.col("__product")) & (F.col("__hour") == F.col("__at"))).join(
        known, F.col("product_id") == F.col("__known"), "left")
    seen = F.greatest("__seen", "__earlier", "__last")
    return placed.filter(seen.isNull() | (F.col("scraped_at") > seen)).select(*arrivals.columns)


def price_changes(accepted: DataFrame, last: DataFrame, threshold: float) -> DataFrame:
    """Accepted rows whose price is more than ``threshold`` percent off the one accepted before."""
    columns = ["product_id", "name", "source", "scraped_at", "price"]
    rows = accepted.select(*columns, F.lit(True).alias("new")).unionByName(
        last.withColumn("new", F.lit(False)), allowMissingColumns=True)
    # Times of accepted rows only rise, so they order a product's rows without ties.
    lagged = previous_row(rows, ["product_id"], "scraped_at", [], ["price", "scraped_at"], prefix="previous_")
    change = 100 * (F.col("price") - F.col("previous_price")) / F.col("previous_price")
    return lagged.withColumn("change_pct", change).filter(F.col("new") & (F.abs("change_pct") > threshold)).select(
        *columns, "previous_price", F.col("previous_scraped_at").alias("previous_at"), "change_pct")


def _last_prices(rows: DataFrame) -> DataFrame:
    return rows.groupBy("product_id").agg(F.max("scraped_at").alias("scraped_at"), F.max_by("price", "scraped_at").alias("price"))


def _process(output_dir: str, state_dir: str, threshold: float):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        rows = price_history(stage_prices(batch, carry=("loaded_at",))).filter(F.col("scraped_at").isNotNull()).select(
            "product_id", "name", "source", "scraped_at", "url", "price", "loaded_at")
        kept = KeptRows(spark, f"{state_dir}/last-prices", STATE_SCHEMA, _last_prices)
        last = kept.before(batch_id)
        accepted = accepted_rows(rows, last).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = last.join(accepted.select("product_id"), "product_id", "left_semi")
            price_changes(accepted, touched, threshold).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")
            kept.write(batch_id, accepted.select("product_id", "scraped_at", "price"))
        finally:
            accepted.unpersist()
    return handle


def run_alerts(spark: SparkSession, landing_dir: str, output_dir: str, state_dir: str,
               threshold: float = 10, files_per_trigger: int | None = None) -> None:
    """Process all arrived observation files, adding alerts to ``output_dir``."""
    ensure_utc(spark)
    reader = spark.readStream.schema(PRICE_OBSERVATIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(landing_dir).writeStream.foreachBatch(_process(output_dir, state_dir, threshold))
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(f"{ALERT_SCHEMA}, batch_id long").parquet(output_dir).drop("batch_id")
