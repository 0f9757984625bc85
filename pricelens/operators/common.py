"""Shared plan helpers: size-checked broadcast joins and small scalars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that several later steps read.

    A lost executor then repeats none of the work before it.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
               null_safe: bool = True) -> DataFrame:
    """Join ``big`` to an aggregated ``small`` side on key columns.

    No broadcast is forced: adaptive execution measures the aggregated side
    once its shuffle stage has run and turns the join into a broadcast join
    only when that measured size is under
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger sides stay a
    shuffle join (with skew splitting). With ``null_safe`` a NULL key matches
    a NULL key.
    """
    renamed = small
    for k in on:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    right = renamed
    cond = None
    for k in on:
        c = (big[k].eqNullSafe(right[f"__r_{k}"]) if null_safe else big[k] == right[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(right, cond, how)
    return joined.drop(*[f"__r_{k}" for k in on])


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of ``df`` (a single small result row)."""
    return df.agg(expr.alias("v")).first()["v"]


def ranked(df: DataFrame, order: list[Column], limit: int | None, rank_type: str = "int") -> DataFrame:
    """Top rows in ``order`` with a 1-based rank.

    The limit is applied first (a top-k that keeps only k rows per task), so
    the rank window runs over at most ``limit`` rows.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast(rank_type))


def ordered_position(df: DataFrame, file_col: str, seq_col: str, block: int = 100_000,
                     within_file: bool = False) -> DataFrame:
    """0-based position of each row in (file_col, seq_col) order over all rows.

    Rows are cut into blocks of consecutive ``seq_col`` values within a file,
    so no task holds more than ``block`` rows however large one file is.
    With ``within_file`` positions restart at 0 in every file.
    Block sizes are aggregated, turned into offsets over the (much smaller)
    block table, and each row adds its rank inside its block.
    """
    from pyspark.sql import Window
    blk = F.floor(F.col(seq_col) / block)
    tagged = df.withColumn("__blk", blk)
    sizes = tagged.groupBy(file_col, "__blk").agg(F.count(F.lit(1)).alias("__n"))
    # One row per block: a running sum over the block table gives each offset
    # (restarting at every file with ``within_file``).
    w_all = (Window.partitionBy(file_col) if within_file else Window).orderBy(
        F.col(file_col).asc_nulls_first(), F.col("__blk").asc_nulls_first())
    offsets = sizes.select(file_col, "__blk",
                           (F.sum("__n").over(w_all.rowsBetween(Window.unboundedPreceding, 0))
                            - F.col("__n")).alias("__off"))
    w_blk = Window.partitionBy(file_col, "__blk").orderBy(F.col(seq_col).asc_nulls_first())
    ranked_rows = tagged.withColumn("__in", F.row_number().over(w_blk) - 1)
    joined = join_small(ranked_rows, offsets, [file_col, "__blk"], how="left")
    return joined.withColumn("position", (F.col("__off") + F.col("__in")).cast("long")) \
        .drop("__blk", "__off", "__in")


def previous_row(df: DataFrame, keys: list[str], ts_col: str, tiebreak: list[str],
                 carry: list[str], prefix: str = "prev_", bucket_micros: int = 3_600_000_000) -> DataFrame:
    """For each row, ``carry`` columns of the preceding row of its key in
    (ts_col, *tiebreak) order (ascending, NULLs last); NULL for the first row.

    Same result as ``lag`` over ``Window.partitionBy(keys)``, but a key holding
    a large share of all rows is not sorted in one task: rows are windowed
    inside (key, time bucket) partitions, and the first row of a bucket takes
    the last row of the key's previous non-empty bucket. The per-bucket last
    rows come from the same windowed data (no second scan), and the stitch
    join reuses the window's partitioning, so only the small table of bucket
    ends is shuffled again. ``ts_col`` must be non-null; rows tied in the
    whole order must agree on ``carry``.
    """
    from pyspark.sql import Window
    order = [F.col(ts_col).asc()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    reverse = [F.col(ts_col).desc()] + [F.col(c).desc_nulls_first() for c in tiebreak]
    # A struct key compares NULL fields as equal, so NULL key parts group together.
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("k"))
    b = df.withColumn("__key", key).withColumn("__b", F.floor(F.unix_micros(ts_col) / F.lit(bucket_micros)))
    w = Window.partitionBy("__key", "__b").orderBy(*order)
    w_rev = Window.partitionBy("__key", "__b").orderBy(*reverse)
    inner = b.select("*", *[F.lag(c).over(w).alias(f"__lag_{c}") for c in carry],
                     (F.row_number().over(w) == 1).alias("__first"),
                     (F.row_number().over(w_rev) == 1).alias("__last"))
    ends = inner.filter("__last").select("__key", "__b", *[F.col(c).alias(f"__l_{c}") for c in carry])
    wk = Window.partitionBy("__key").orderBy("__b")
    prev = ends.select("__key", "__b", *[F.lag(f"__l_{c}").over(wk).alias(f"__p_{c}") for c in carry])
    joined = inner.join(prev, ["__key", "__b"], "left")
    return joined.select(*df.columns, *[
        F.when(F.col("__first"), F.col(f"__p_{c}")).otherwise(F.col(f"__lag_{c}")).alias(f"{prefix}{c}")
        for c in carry])
