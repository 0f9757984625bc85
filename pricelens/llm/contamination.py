"""Benchmark decontamination: test passages that occur in training documents.

Every run of ``size`` consecutive words of a test item is a window; an item of
fewer words is one window of its own length. The documents are searched in two
steps, both against broadcast hash sets. A window of L words covers exactly one
block of ``(L + 1) // 2`` words that starts at a multiple of that length, so
only these blocks are looked up for every document. Around a block that occurs
in a test item, the whole windows are looked up and their words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import NOT_ALPHANUMERIC, split_words, unused_name

WINDOW = 13
# Windows of test items that one broadcast may hold (about 200 bytes each).
BROADCAST_WINDOWS = 1_000_000


def _block(length: Column | int) -> Column | int:
    return F.floor((length + 1) / 2).cast("int") if isinstance(length, Column) else (length + 1) // 2


def _windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct windows of the test items: words, length and the items that hold them.

    The empty window is one of them. Every document holds it once, so that
    documents without any test passage stay in the result.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"),
                             split_words(F.col(text_col), NOT_ALPHANUMERIC).alias("words"))
    length = F.least(F.size("words"), F.lit(size))
    runs = items.filter(F.size("words") > 0).select(
        "item", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                                      lambda i: F.slice("words", i, length))).alias("window"))
    empty = benchmark.sparkSession.range(1).select(F.lit(None).cast("string").alias("item"),
                                                   F.array().cast("array<string>").alias("window"))
    return (runs.unionByName(empty).groupBy("window").agg(F.collect_set("item").alias("items"))
            .select("window", "items", F.size("window").alias("length"), F.xxhash64("window").alias("hash")))


def _document_blocks(words: Column, lengths: list[int]) -> Column:
    """For each window length, the hashed blocks of a document with their positions."""
    def blocks(length: int) -> Column:
        step = _block(length)
        if not length:
            starts = F.array(F.lit(1))
        else:
            starts = F.when(F.size(words) >= length, F.sequence(
                F.lit(1), F.greatest(F.size(words) - step + 1, F.lit(1)), F.lit(step))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            F.lit(length).alias("length"), i.alias("at"), F.xxhash64(F.slice(words, i, step)).alias("block")))
    return F.concat(*[blocks(n) for n in lengths])


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW,
                       min_share: float = 0.05) -> DataFrame:
    """Test passages in each document, one row per row of ``documents``.

    Columns: the id, ``text_hash``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a test window), ``spans`` (merged, 0-based word ranges with
    ``first`` and ``after``), ``items`` (sorted ids of the items found) and
    ``contaminated`` (hits make up ``min_share`` of the words or more).
    A NULL or empty text has no words and is clean; repeated rows each keep
    their row; NULL ids are kept; NULL or empty items are left out.
    """
    windows = _windows(benchmark, item_col, item_text_col, size).persist()
    counts = {row["length"]: row["n"] for row in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    small = sum(counts.values()) <= BROADCAST_WINDOWS
    side = F.broadcast if small else (lambda table: table)
    step = _block(F.col("length"))
    starts = F.sequence(F.lit(1), F.greatest(F.col("length") - step + 1, F.lit(1)))
    blocks = windows.select(F.col("length").alias("b_length"), F.explode(
        F.transform(starts, lambda i: F.xxhash64(F.slice("window", i, step)))).alias("b_hash")).distinct()

    words = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                             split_words(F.col(text_col), NOT_ALPHANUMERIC).alias("words"))
    placed = words.select("*", F.explode(_document_blocks(F.col("words"), sorted(counts))).alias("b")).select(
        "id", "text_hash", "words", "b.length", "b.at", "b.block")
    near = placed.join(side(blocks), (F.col("block") == F.col("b_hash")) & (F.col("length") == F.col("b_length")), "left_semi")
    # The windows whose only aligned block is this one.
    first = F.greatest(F.col("at") - F.col("length") + _block(F.col("length")), F.lit(1))
    last = F.least(F.col("at"), F.size("words") - F.col("length") + 1)
    around = near.select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias("start")).select(
        "id", "text_hash", F.size("words").alias("n_words"), "start",
        F.slice("words", F.col("start"), F.col("length")).alias("found"))
    hits = around.join(side(windows), (F.xxhash64("found") == F.col("hash")) & (F.col("found") == F.col("window")))
    whole = hits.groupBy("id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(F.col("length") == 0, 1)).alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("length") > 0, F.struct(
            (F.col("start") - 1).alias("first"), (F.col("start") - 1 + F.col("length")).alias("after"))))).alias("found"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    merged = whole.withColumn("spans", _merge_spans(F.col("found"))).withColumn(
        "n_hit", F.aggregate("spans", F.lit(0), lambda n, s: n + s["after"] - s["first"]))
    return merged.select(
        F.col("id").alias(id_col), "text_hash", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), "spans", "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.round(F.lit(min_share) * F.col("n_words"), 6))).alias("contaminated"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).drop("copy")


def _merge_spans(found: Column) -> Column:
    """Ranges sorted by start, with those that touch or overlap made one."""
    kind = "struct<done:array<struct<first:int,after:int>>,first:int,after:int>"
    begin = F.struct(F.array().cast("array<struct<first:int,after:int>>").alias("done"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("after")).cast(kind)

    def close(state: Column) -> Column:
        return F.when(state["first"].isNull(), state["done"]).otherwise(F.concat(state["done"], F.array(
            F.struct(state["first"].alias("first"), state["after"].alias("after")))))

    def add(state: Column, span: Column) -> Column:
        joins = state["after"] >= span["first"]
        return F.struct(
            F.when(joins, state["done"]).otherwise(close(state)).alias("done"),
            F.when(joins, state["first"]).otherwise(span["first"]).alias("first"),
            F.when(joins, F.greatest(state["after"], span["after"])).otherwise(span["after"]).alias("after")).cast(kind)

    return F.aggregate(found, begin, add, close)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``documents`` without the contaminated ones; all other rows and columns stay as they are, whatever their names."""
    key, digest = (unused_name(documents, name) for name in ("__id", "__hash"))
    found = (find_contamination(documents, benchmark, id_col, text_col, **options).filter("contaminated")
             .select(F.col(id_col).alias(key), F.col("text_hash").alias(digest)).distinct())
    return documents.join(found, documents[f"`{id_col}`"].eqNullSafe(F.col(key))
                          & (F.xxhash64(documents[f"`{text_col}`"]) == F.col(digest)), "left_anti")


def cut_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``documents`` with the test passages cut out of their texts, each with the separators before it.

    NULL texts stay NULL, repeated rows are all kept and cut, and other columns may have any name.
    """
    key, digest, spans = (unused_name(documents, name) for name in ("__id", "__hash", "__spans"))
    found = (find_contamination(documents, benchmark, id_col, text_col, **options).filter("n_hit > 0")
             .select(F.col(id_col).alias(key), F.col("text_hash").alias(digest), F.col("spans").alias(spans))
             .dropDuplicates([key, digest]))
    joined = documents.join(found, documents[f"`{id_col}`"].eqNullSafe(F.col(key))
                            & (F.xxhash64(documents[f"`{text_col}`"]) == F.col(digest)), "left")
    separator = NOT_ALPHANUMERIC.rstrip("+")
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"{separator}*[^{separator[1:]}+"), F.lit(0))
    rest = F.regexp_extract(F.col(text_col), f"{NOT_ALPHANUMERIC}$", 0)
    kept = F.filter(pieces, lambda piece, i: ~F.exists(spans, lambda s: (i >= s["first"]) & (i < s["after"])))
    text = F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(F.concat(F.array_join(kept, ""), rest))
    return joined.withColumn(text_col, text).select(*[F.col(f"`{c}`") for c in documents.columns])
