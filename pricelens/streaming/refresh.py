"""Incremental refresh: arriving observation files extend the history and
update the newest row of every product.

Each micro-batch is staged and filtered like the batch history. Its valid rows
are written under its batch id, so that a repeated batch never doubles them. The
newest row per product is the same however rows are grouped and ordered;
therefore the result equals the batch ``latest_prices`` over all rows, and a
late row takes a product's place only when it wins the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.prepare import latest_prices, price_history, stage_prices
from pricelens.schemas import PRICE_OBSERVATIONS, STAGED
from pricelens.session import ensure_utc, shared_dir
from pricelens.sources.sinks import exists
from pricelens.streaming.state import KeptRows


def _newest(spark: SparkSession, state_dir: str) -> KeptRows:
    return KeptRows(spark, f"{state_dir}/newest", STAGED, latest_prices)


def _process(state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        ensure_utc(batch.sparkSession)
        newest = _newest(batch.sparkSession, state_dir)
        newest.before(batch_id)  # fails where the state is gone
        valid = price_history(stage_prices(batch))
        valid.write.mode("overwrite").parquet(f"{state_dir}/history/batch_id={batch_id}")
        newest.write(batch_id, valid)
    return handle


def default_state_dir(spark: SparkSession, name: str = "stream-refresh") -> str:
    return f"{shared_dir(spark)}/pricelens-streams/{name}"


def run_refresh(spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int | None = None) -> None:
    """Process every observation file that has arrived and not been processed.

    Progress is checkpointed under ``state_dir``, so a restart resumes after
    the last committed micro-batch without losing or repeating rows.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(PRICE_OBSERVATIONS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(_process(state_dir))
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest valid row of every product so far."""
    return _newest(spark, state_dir).current()


def history_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """All valid rows appended so far (one folder per micro-batch)."""
    if not exists(spark, f"{state_dir}/history"):
        return spark.createDataFrame([], STAGED)
    return spark.read.schema(STAGED).parquet(f"{state_dir}/history").select(*[f.name for f in STAGED.fields])
