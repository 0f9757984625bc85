"""Rows that a stream keeps from one micro-batch to the next, such as the newest of every product."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pricelens.sources.sinks import exists

# Every so many batches, all rows are written instead of those that changed.
FULL_EVERY = 20


class KeptRows:
    """A table that every micro-batch adds to under its batch id.

    ``merge`` reduces rows of several batches to those that count, whatever the
    order. A batch reads what was written since the last full write before it,
    so one that is repeated after a stop gives the same rows again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _written(self, last: int) -> DataFrame:
        """All rows as of batch ``last``."""
        since = last // FULL_EVERY * FULL_EVERY
        return self.merge(self._table().filter(F.col("batch_id").between(since, last)).drop("batch_id"))

    def _table(self) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema, StructField("batch_id", LongType())])).parquet(self.path)

    def before(self, batch_id: int) -> DataFrame:
        """The rows that the batches before this one left."""
        if not batch_id:
            return self.spark.createDataFrame([], self.schema)
        if not exists(self.spark, f"{self.path}/batch_id={batch_id - 1}"):
            raise RuntimeError(f"batch {batch_id} needs the rows of the one before, which are not in {self.path}")
        return self._written(batch_id - 1)

    def write(self, batch_id: int, changed: DataFrame) -> None:
        """Write the rows of a batch, or all of them when a full write is due."""
        rows = changed if batch_id % FULL_EVERY else changed.unionByName(self.before(batch_id))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def current(self) -> DataFrame:
        """The rows after the last batch; none before the first."""
        if not exists(self.spark, self.path):
            return self.before(0)
        # A later batch without rows leaves things as they are.
        last = self._table().agg(F.max("batch_id")).first()[0]
        return self.before(0) if last is None else self._written(last)
