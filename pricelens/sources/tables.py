"""Reading the stored Parquet tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import schemas
from pricelens.session import ensure_utc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Columns are cast to the declared types so that a stored variant (for
    example a timestamp written without zone) reads the same way.
    """
    ensure_utc(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None,
               limit: int | None = None) -> DataFrame:
    """Table scan with an optional projection and preview limit."""
    df = read_table(spark, data_dir, name)
    if columns:
        df = df.select(*columns)
    if limit is not None:
        df = df.limit(limit)
    return df
