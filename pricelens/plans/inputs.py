"""The derived inputs most jobs share: staged, history, cleaned and catalogue."""

from __future__ import annotations

import zlib
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.catalog import build_catalog
from pricelens.operators.prepare import latest_prices, price_history, stage_prices
from pricelens.rules import CatalogRules, load_rules
from pricelens.sources import sinks
from pricelens.sources.tables import read_table


_CONFIG_CACHE: dict = {}


class Inputs:
    """Lazily built DataFrames over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _stamp(self, name: str) -> tuple:
        """(path, modification time, size) of a stored table, without a job."""
        path = f"{self.data_dir.rstrip('/')}/{name}.parquet"
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        status = fs.getFileStatus(hpath)
        return path, status.getModificationTime(), status.getLen()

    def _config(self, name: str, build):
        """A small configuration table's parsed form, cached per process until
        the stored file changes."""
        key = (name, self._stamp(name))
        if key not in _CONFIG_CACHE:
            _CONFIG_CACHE[key] = build(self.table(name))
        return _CONFIG_CACHE[key]

    @cached_property
    def rules(self) -> CatalogRules:
        return self._config("catalog_rules", load_rules)

    @cached_property
    def retailers(self):
        from pricelens.operators.ingest import Retailers
        return self._config("retailers", Retailers.load)

    @cached_property
    def staged(self) -> DataFrame:
        return stage_prices(self.table("price_observations"))

    @cached_property
    def history(self) -> DataFrame:
        # The same rows as filtering the staged view; stated on the stored
        # columns as well so the Parquet scan can skip on price and name.
        raw = self.table("price_observations").filter(
            (F.col("price") > 0) & F.col("product_name").isNotNull())
        return price_history(stage_prices(raw))

    @cached_property
    def cleaned(self) -> DataFrame:
        return latest_prices(self.history)

    @property
    def cleaned_name(self) -> str:
        """The stored cleaned table of this data folder in the catalog."""
        return f"prices_cleaned_{zlib.crc32(self.data_dir.rstrip('/').encode()):08x}"

    def stored_cleaned(self) -> str:
        """Name of the stored cleaned table, which is written first if there is none."""
        if not self.spark.catalog.tableExists(self.cleaned_name):
            sinks.replace_table(self.cleaned, self.cleaned_name)
        return self.cleaned_name

    def catalog(self, mode: str = "as_served") -> DataFrame:
        return build_catalog(self.cleaned, self.rules, mode)

    def retailer_sources(self) -> list[str]:
        """Retailer names from the fixed four-row retailers table."""
        return sorted(self.retailers.dialect)


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` cached while a multi-pass computation runs over it.

    Cached blocks lost with an executor are recomputed from lineage.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def local_copy(df: DataFrame) -> DataFrame:
    """A small, bounded result (a few rows per group, bin or term) held locally."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
