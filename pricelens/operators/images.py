"""Image references: the name-to-image lookup and the joins that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import unicode_trim


def _key(col: str, key_len: int):
    return F.substring(unicode_trim(F.col(col)), 1, key_len)


def latest_per_key(refs: DataFrame, key_len: int, image_len: int | None = None,
                   require_name: bool = True) -> DataFrame:
    """One image per trimmed, truncated name: the latest in
    (captured_at, ref_file, record_no) order. A combinable max, so a title
    repeated across many files is reduced map-side."""
    rows = refs.filter(F.coalesce(unicode_trim("image_url"), F.lit("")) != "")
    if require_name:
        rows = rows.filter(F.coalesce(unicode_trim("product_name"), F.lit("")) != "")
    image = F.substring("image_url", 1, image_len) if image_len else F.col("image_url")
    return (rows.select(_key("product_name", key_len).alias("product_name"), image.alias("image_url"),
                        "captured_at", "ref_file", "record_no")
            .filter(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.max(F.struct("captured_at", "ref_file", "record_no", "image_url")).alias("w"))
            .select("product_name", F.col("w.image_url").alias("image_url")))


def build_image_lookup(refs: DataFrame, key_len: int = 500) -> DataFrame:
    return latest_per_key(refs, key_len, image_len=500)


def merge_images(cleaned: DataFrame, lookup: DataFrame, key_len: int = 500) -> DataFrame:
    """Match-only merge: a cleaned row whose cut name equals a lookup key takes
    its image and is marked updated; nothing is inserted or removed.

    Raises when one target row would match two update rows, as SQL MERGE does.
    """
    repeated = lookup.groupBy("product_name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if repeated.limit(1).count():
        raise ValueError("merge update matched a target row more than once")
    upd = lookup.select(F.col("product_name").alias("__k"), F.col("image_url").alias("__img"))
    joined = cleaned.join(upd, F.substring(cleaned["name"], 1, key_len) == upd["__k"], "left")
    matched = F.col("__k").isNotNull()
    return joined.select(*[F.when(matched, F.col("__img")).otherwise(F.col("image_url")).alias("image_url")
                           if c == "image_url" else F.col(c) for c in cleaned.columns],
                         matched.alias("updated"))


def join_images(cleaned: DataFrame, refs: DataFrame, matched_only: bool = False) -> DataFrame:
    """Cleaned rows joined to image references by exact, untrimmed name."""
    r = refs.select(F.col("product_name").alias("__n"), F.col("image_url").alias("ref_image_url"))
    joined = cleaned.join(r, cleaned["name"] == r["__n"], "inner" if matched_only else "left")
    return joined.select("product_id", "name", "ref_image_url")


def match_by_name(cleaned: DataFrame, refs: DataFrame, key_len: int = 200) -> DataFrame:
    lookup = latest_per_key(refs, key_len, require_name=False)
    lk = lookup.select(F.col("product_name").alias("__k"), F.col("image_url").alias("__img"))
    joined = cleaned.join(lk, _key("name", key_len) == lk["__k"], "left")
    return joined.select("product_id", F.col("__img").alias("image_url"),
                         F.col("__k").isNotNull().alias("matched"))


def matched_names(cleaned: DataFrame, refs: DataFrame, key_len: int = 300,
                  sources: list[str] | None = None) -> DataFrame:
    rows = cleaned.filter(F.col("name").isNotNull())
    if sources:
        rows = rows.filter(F.col("source").isin(*sources))
    keys = (refs.filter(F.coalesce(unicode_trim("image_url"), F.lit("")) != "")
            .select(_key("product_name", key_len).alias("__k")).filter(F.col("__k").isNotNull()).distinct())
    return (rows.join(keys, _key("name", key_len) == keys["__k"], "left_semi")
            .select("name").distinct())


def merge_update(target: DataFrame, updates: DataFrame, on: str, columns: list[str]) -> DataFrame:
    """Match-only MERGE: target rows whose ``on`` value has an update take the
    update's ``columns``; other rows are unchanged; nothing is inserted.

    Raises when an ``on`` value has two or more update rows, as SQL MERGE does.
    """
    repeated = updates.groupBy(on).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if repeated.limit(1).count():
        raise ValueError("merge update matched a target row more than once")
    upd = updates.select(F.col(on).alias("__on"), *[F.col(c).alias(f"__u_{c}") for c in columns])
    joined = target.join(upd, target[on] == upd["__on"], "left")
    matched = F.col("__on").isNotNull()
    return joined.select(*[F.when(matched, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) if c in columns
                           else F.col(c) for c in target.columns])
