"""Sinks: table writes, CSV and JSON exports, schema changes."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.session import shared_dir

log = logging.getLogger(__name__)


def warehouse_path(spark: SparkSession, table: str) -> str:
    """Stable location of a named table for this application.

    ``pricelens.warehouse`` names the warehouse folder; by default it lies in
    the shared folder of ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("pricelens.warehouse", None)
    if not root:
        root = f"{shared_dir(spark)}/pricelens-warehouse-{spark.sparkContext.applicationId}"
    return f"{root.rstrip('/')}/{table}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Fully refresh a Parquet table and return it read back."""
    writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to new files and let the catalog's table ``name`` point to them; returns these rows.

    Readers see the old rows or the new ones. ``df`` may read the old table. Old
    files stay where they are.
    """
    spark = df.sparkSession
    path = f"{warehouse_path(spark, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    if spark.catalog.tableExists(name):
        if _columns(spark.table(name)) == _columns(df):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return written
        spark.sql(f"DROP TABLE {name}")  # the table's entry only: its files aren't managed by the catalog
    spark.catalog.createTable(name, path, "parquet", df.schema)
    return written


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def materialize(df: DataFrame, name: str, kind: str = "table") -> DataFrame:
    """Publish a model as a temporary view or a fully refreshed table of the catalog."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    return replace_table(df, name)


def report(spark: SparkSession, job: str, steps: list[tuple[str, dict[str, int]]]) -> None:
    """Leave the row counts of a run in the temporary view ``<job>_report`` (step, measure, rows), and log them."""
    rows = [(step, measure, int(count)) for step, counts in steps for measure, count in counts.items()]
    spark.createDataFrame(rows, "step string, measure string, rows bigint").createOrReplaceTempView(f"{job}_report")
    for step, measure, count in rows:
        log.info("%s, %s: %d rows %s", job, step, count, measure)


def _csv_field(col: F.Column, dtype: T.DataType) -> F.Column:
    """One CSV field: strings quoted with embedded quotes doubled, NULL empty."""
    if isinstance(dtype, T.StringType):
        return F.when(col.isNull(), F.lit("")).otherwise(
            F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.coalesce(col.cast("string"), F.lit(""))


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """UTF-8 CSV with a header, every string quoted, NULL as empty, CRLF line ends.

    Lines are formatted with column expressions and written as text, so a
    line break inside a value is kept byte for byte (the CSV writer would
    rewrite it to the line separator). Every part file starts with the
    header: the first row of each partition carries it.
    """
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in df.schema.fields)
    line = F.concat_ws(",", *[_csv_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields])
    first_in_partition = (F.monotonically_increasing_id() % F.lit(1 << 33)) == 0
    text = df.select(F.when(first_in_partition, F.concat(F.lit(header + "\r\n"), line))
                     .otherwise(line).alias("value"))
    if df.isEmpty():
        text = df.sparkSession.range(1).select(F.lit(header).alias("value"))
    text.write.mode("overwrite").option("lineSep", "\r\n").option("compression", "none").text(path)
    return (df.sparkSession.read.schema(df.schema)
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "\u0001")  # no field holds it, so only fields without quotes are NULL
            .option("lineSep", "\r\n").option("encoding", "UTF-8").csv(path))


def _json_safe(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None).cast(dtype)).otherwise(col)
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return col


def to_json_records(df: DataFrame, key: str) -> DataFrame:
    """Each row as a JSON object with every column present; NaN and infinities
    as null, timestamps as ISO-8601 UTC strings."""
    fields = [_json_safe(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    return df.select(F.col(key), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record"))


def add_column(spark: SparkSession, name: str, column: str, dtype: str = "string") -> DataFrame:
    """Add a nullable column to a table of the catalog when absent; no file is written.

    Returns the columns with their 1-based ordinals.
    """
    if column.lower() not in map(str.lower, spark.table(name).columns):
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS (`{column}` {dtype})")
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(spark.table(name).schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent columns are NULL."""
    present = set(df.columns)
    return df.select(*[(F.col(f"`{f.name}`").cast(f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def append_rows(df: DataFrame, name: str) -> int:
    """Append rows to a table of the catalog, aligned to its columns; returns how many."""
    seen = Observation("appended")
    align_to(df, df.sparkSession.table(name).schema).observe(seen, F.count(F.lit(1)).alias("n")).write.insertInto(name)
    return int(seen.get["n"])


def replace_source(df: DataFrame, name: str, source: str) -> dict[str, int]:
    """Put the given rows in place of all rows of one retailer, even when there are none; returns the counts."""
    current = df.sparkSession.table(name)
    of_source = F.col("source").eqNullSafe(F.lit(source))
    before, inserted = Observation("before"), Observation("inserted")
    kept = current.observe(before, F.count_if(of_source).alias("n")).filter(~of_source)
    incoming = align_to(df, current.schema).withColumn("source", F.lit(source)).observe(inserted, F.count(F.lit(1)).alias("n"))
    replace_table(kept.unionByName(incoming), name)
    return {"deleted": before.get["n"], "inserted": inserted.get["n"]}
