"""Session settings and the shared storage folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pricelens") -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("PRICELENS_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All stored times are UTC; pin the session zone before any cast."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not value:
        defined = context._jsc.sc().getCheckpointDir()
        if defined.isDefined():
            return defined.get().rstrip("/")
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        value = tempfile.mkdtemp(prefix="pricelens-")
        context.setCheckpointDir(value)
        return shared_dir(spark)
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/pricelens/{name}-{uuid.uuid4().hex[:12]}"
