"""Document fingerprints that can be added and subtracted.

A text is a multiset of passages: its lines, cut again after sentence ends.
Each passage is hashed into a wide vector, and a text's fingerprint is the sum
of these vectors, every lane modulo a power of two. The order of passages
therefore doesn't matter, and passages are added to or taken from a stored
fingerprint without reading the text again.

Lane 0 counts passages. Six dense lanes take a 32-bit value from every passage
and decide equality. In the sparse lanes a passage fills one lane of one level;
each level takes half as many passages as the one before, so that the last ones
are sparse for the longest text that a row can hold. The share of sparse lanes
that differ tells how many passages do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DENSE, LEVELS, WIDTH = 6, 28, 16  # a width of 2 ** 4
LOW_32 = (1 << 32) - 1
SPARSE_FROM = 1 + DENSE


def passages(text: Column) -> Column:
    """The lines of a text, cut after sentence ends, without empty ones; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\n+|(?<=[.!?])\s+"), "")


def _placed(passage: Column) -> Column:
    """A passage's level, its lane there and its 16-bit value, in one number."""
    bits = F.xxhash64(passage, F.lit(0))
    level = F.lit(LEVELS - 1)
    for i in reversed(range(LEVELS - 1)):
        level = F.when(bits.bitwiseAND(F.lit(1 << i)) != 0, i).otherwise(level)
    lane = F.shiftrightunsigned(bits, 28) % WIDTH
    return (level * WIDTH + lane) * 65536 + F.shiftrightunsigned(bits, 32) % 65536


def _sparse_lanes(placed: Column) -> Column:
    def lanes(part: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(WIDTH - 1)), lambda lane: F.aggregate(
            part, F.lit(0).cast("long"),
            lambda total, p: total + F.when(F.shiftright(p, 16) % WIDTH == lane, p % 65536).otherwise(0)) % 65536)

    def levels(part: Column, first: int, last: int) -> Column:
        return F.transform(F.sequence(F.lit(first), F.lit(last)), lambda level: lanes(F.filter(part, lambda p: F.shiftright(p, 20) == level)))

    # One passage in 256 is above the first eight levels: only those are searched for the others.
    high = F.filter(placed, lambda p: F.shiftright(p, 20) >= 8)
    return F.flatten(F.concat(levels(placed, 0, 7), F.flatten(F.transform(F.array(high), lambda part: levels(part, 8, LEVELS - 1)))))


def _dense_lane(parts: Column, number: int) -> Column:
    total = F.aggregate(parts, F.lit(0).cast("long"),
                        lambda total, p: total + F.xxhash64(p, F.lit(number)).bitwiseAND(F.lit(LOW_32)))
    return total.bitwiseAND(F.lit(LOW_32))


def with_fingerprint(table: DataFrame, text_col: str, to: str) -> DataFrame:
    """``table`` with the fingerprint of a text column, an array of lanes, in ``to``.

    Equal texts have equal fingerprints. A NULL text counts as empty: all lanes are 0.
    """
    parts = table.withColumn("__passages", passages(F.col(text_col)))
    parts = parts.withColumn("__placed", F.transform("__passages", _placed))
    dense = [_dense_lane(F.col("__passages"), i) for i in range(1, DENSE + 1)]
    # Reading __placed twice keeps its hashes in a column of their own instead of making them anew for each lane.
    count = F.size("__placed").cast("long")
    return parts.withColumn(to, F.concat(F.array(count, *dense), _sparse_lanes(F.col("__placed")))).drop("__passages", "__placed")


def combine(one: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint of two texts together; with ``sign=-1``, of ``one`` without the passages of ``other``."""
    return F.transform(F.arrays_zip(one.alias("a"), other.alias("b")), lambda lane, i: F.pmod(
        lane["a"] + sign * lane["b"], F.when(i < SPARSE_FROM, F.lit(1 << 32)).otherwise(F.lit(65536))))


def as_text(fingerprint: Column) -> Column:
    """Fixed-width lower-case hexadecimal digits of all lanes."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda lane, i: F.lpad(
        F.hex(lane), F.when(i < SPARSE_FROM, 8).otherwise(4), F.lit("0"))), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of passages that two texts have in common (0 to 1; 1 for equal fingerprints).

    The estimate is the Jaccard similarity of the two multisets of passages,
    from the lowest level whose lanes aren't nearly all different.
    """
    changed = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda level: F.aggregate(
        F.sequence(F.lit(0), F.lit(WIDTH - 1)), F.lit(0), lambda n, lane: n + (
            F.get(one, SPARSE_FROM + level * WIDTH + lane) != F.get(other, SPARSE_FROM + level * WIDTH + lane)).cast("int")))

    def estimate(counts: Column) -> Column:
        level = F.array_position(F.transform(counts, lambda n: n <= WIDTH * 3 // 4), True)
        above = F.aggregate(F.slice(counts, F.greatest(level, F.lit(1)).cast("int"), LEVELS), F.lit(0.0),
                            lambda total, n: total - WIDTH * F.log(1 - F.least(n, F.lit(WIDTH - 0.5)) / WIDTH))
        different = F.greatest(above * F.pow(F.lit(2.0), level - 1), F.lit(1.0))
        both = F.get(one, 0) + F.get(other, 0)
        return F.when(level == 0, 0.0).otherwise(F.greatest((both - different) / (both + different), F.lit(0.0)))

    return F.when(one == other, 1.0).otherwise(F.get(F.transform(F.array(changed), estimate), 0))
