"""Shards of nearly equal bytes, with equal texts side by side.

Records are ordered by a hash of their text. A sample in which a record counts
by its size gives the boundaries that cut this order into many ranges of about
equal bytes. A text with so many copies that they fill several ranges gets a
range of its own, and ranges that turn out too full are cut again, so that no
task gets much more than others. The ranges then go to the shards, largest
first, each to the one with the fewest bytes.
"""

from __future__ import annotations

import heapq
from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import stored
from pricelens.llm.text import unused_name

RANGES_PER_SHARD = 64
WHOLE_PER_SHARD = 4
SAMPLES_PER_RANGE = 32


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for NULL), and one for the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _numbers(values: list[int]) -> Column:
    """A constant array, written as one text so that thousands of values stay a small plan."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>") if values else F.array().cast("array<bigint>")


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are below ``key``, by halving steps."""
    halves = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    table = _numbers(cuts)
    return F.aggregate(_numbers(halves), F.lit(0).cast("long"), lambda at, step: F.when(
        F.get(table, (at + step - 1).cast("int")) < key, at + step).otherwise(at)) if cuts else F.lit(0).cast("long")


def _sampled_cuts(records: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries between ranges of about equal bytes, from records drawn by size.

    Whether a record is drawn depends on its hashes alone. A key at several
    boundaries is cut off from the keys below it as well.
    """
    chance = F.pmod(F.xxhash64("key", "id"), F.lit(1 << 20)) / float(1 << 20)
    drawn = records.select("key", F.floor(F.col("size") * (SAMPLES_PER_RANGE * ranges / total) + chance).alias("times")).filter("times > 0")
    found = drawn.agg(F.percentile("key", [i / ranges for i in range(1, ranges)], F.col("times"))).first()[0] or []
    keys = [int(k) for k in found]
    return sorted({*keys, *[k - 1 for k, following in zip(keys, keys[1:]) if k == following]})


def _deal(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for every unit: largest first, to the shard with the fewest bytes."""
    filled = [(0, shard) for shard in range(shards)]
    chosen = {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        held, shard = filled[0]
        chosen[unit] = shard
        heapq.heapreplace(filled, (held + sizes[unit], shard))
    return chosen


def assign_shards(table: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``table`` with ``size`` (bytes), ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Shards differ by about a range in bytes, or by the largest record. Equal
    texts share a shard unless they are more than a quarter of one. NULL
    texts count as equal and empty. Repeated rows each get a slot. Columns named
    like the new ones are replaced. The driver holds a few numbers for each
    range: ``RANGES_PER_SHARD`` a shard, or four for each shuffle partition.
    """
    spark = table.sparkSession
    ranges = max(RANGES_PER_SHARD * shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.col(f"`{text_col}`")
    # 52 bits, which a quantile holds exactly.
    key, number = F.shiftrightunsigned(F.xxhash64(text), 12), F.xxhash64(F.col(f"`{id_col}`"))
    records = stored(table.select(key.alias("key"), number.alias("id"), text_size(text).alias("size")), "record-sizes")
    total = records.agg(F.sum("size")).first()[0] or 1
    cuts = _sampled_cuts(records, total, ranges)

    found = records.groupBy(_range_of(F.col("key"), cuts).alias("range")).agg(
        F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("one_text")).collect()
    parts, one_text = [1] * (len(cuts) + 1), [0] * (len(cuts) + 1)
    for row in found:
        if row["size"] * ranges > 2 * total:
            parts[row["range"]], one_text[row["range"]] = -(-row["size"] * ranges // total), int(row["one_text"])
    first = [0, *accumulate(parts)][:-1]
    # The pieces of a range stay together, as long as the other ranges can even out the shards.
    apart = {row["range"] for row in found if row["size"] * shards * WHOLE_PER_SHARD > total}
    unit_of = [piece if at in apart else first[at] for at, n in enumerate(parts) for piece in range(first[at], first[at] + n)]

    def piece_of(key: Column, number: Column) -> Column:
        at = _range_of(key, cuts).cast("int")
        within = F.when(F.get(_numbers(one_text), at) == 1, number).otherwise(key)
        return (F.get(_numbers(first), at) + F.pmod(within, F.get(_numbers(parts), at))).cast("int")

    pieces = {row["piece"]: row for row in records.groupBy(piece_of(F.col("key"), F.col("id")).alias("piece")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    units: Counter[int] = Counter()
    for piece, row in pieces.items():
        units[unit_of[piece]] += row["size"]
    chosen = _deal(units, shards)
    shard_of, start_of, held = [0] * sum(parts), [0] * sum(parts), [0] * shards
    for piece in sorted(pieces):
        shard_of[piece] = shard = chosen[unit_of[piece]]
        start_of[piece] = held[shard]
        held[shard] += pieces[piece]["rows"]

    key_name, piece_name = unused_name(table, "key"), unused_name(table, "piece")
    place = Window.partitionBy(piece_name).orderBy(key_name, F.col(f"`{id_col}`"))
    added = {"size": text_size(text), "shard": F.get(_numbers(shard_of), F.col(piece_name)).cast("int"),
             "slot": F.get(_numbers(start_of), F.col(piece_name)) + F.row_number().over(place) - 1}
    kept = [f"`{c}`" for c in table.columns if c.lower() not in added]
    return table.withColumns({key_name: key, piece_name: piece_of(key, number)}).select(
        *kept, *[column.alias(name) for name, column in added.items()])


def write_shards(sharded: DataFrame, place: str) -> None:
    """Write a table with ``shard`` and ``slot`` to one folder of Parquet files for each shard, in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(place)
