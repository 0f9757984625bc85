"""Documents linked by the Jaccard similarity of their word shingles, found exactly.

Two sets with a similarity of 0.8 or more differ in at most a ninth of their
summed sizes. Sizes are cut into bands, so that such sets lie in one band or in
neighbouring ones. For each band, a hash deals all shingles into segments, more
of them than the largest difference H. Every differing segment costs one
shingle at least, so two similar sets have equal segments. A set whose shingles
fall into H segments or fewer adds each segment with one shingle left out.

How many sets hold a segment is counted. A set with more than H segments of its
own has no similar set. Any other set needs to look up only as many segments as
make up H + 1 with those of its own, and takes the rarest. It is compared with
one set of each looked-up segment, its centre. Sets of different components that
share a centre are then compared with each other, unless their differences from
the centre already show that they aren't similar. All comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.components import components, stored
from pricelens.llm.text import WHITE, split_words, unused_name

SHINGLE = 5
SPARE = 1.2  # segments for each one that must exist
ALWAYS = -(1 << 20)  # marks sets that take part whatever their segments' counts


def _band_starts(limit: int = 1 << 40) -> np.ndarray:
    starts = [1]
    while starts[-1] < limit:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 5 // 4)))
    return np.array(starts)


STARTS = _band_starts()


def _mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ value >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return value ^ value >> np.uint64(32)


def _shingles(words: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ordered by text, and the text each belongs to."""
    lengths = words.value_lengths().to_numpy().astype(np.int64)
    hashes = words.flatten().to_numpy().view(np.uint64)
    first = np.cumsum(lengths) - lengths
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
    end = first[owner] + lengths[owner]
    value = np.zeros(len(owner), np.uint64)
    for i in range(size):  # shorter texts are one shingle of all their words
        inside = start + i < end
        value[inside] = _mix(value[inside] * np.uint64(31) + hashes[start[inside] + i] + np.uint64(i + 1))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]


def _segments(value: np.ndarray, owner: np.ndarray, sizes: np.ndarray, lower: bool) -> tuple[np.ndarray, ...]:
    """Signatures of segments for the sets' own band, or for the one below: signature, text, spare segments."""
    band = np.searchsorted(STARTS, np.maximum(sizes, 1), side="right") - 1 - lower
    top = STARTS[np.maximum(band, 0) + 1] - 1
    number = np.where((sizes > 0) & (band >= 0), np.ceil(SPARE * (top // 4 + 1)).astype(np.int64) + 1, 0)
    differ = (sizes + np.minimum(top, sizes)) // 9 if lower else sizes // 4
    offset = np.cumsum(number) - number
    live = number[owner] > 0
    value, owner = value[live], owner[live]
    salted = _mix(value + np.uint64(7) * band[owner].astype(np.uint64))
    at = offset[owner] + (salted % number[owner].astype(np.uint64)).astype(np.int64)
    total = np.zeros(int(number.sum()), np.uint64)
    np.add.at(total, at, salted)
    text = np.repeat(np.arange(len(sizes)), number)
    seed = _mix((np.arange(len(total)) - offset[text]).astype(np.uint64) << np.uint64(8) | band[text].astype(np.uint64))
    held = np.bincount(at, minlength=len(total)) > 0
    spare = np.bincount(text[held], minlength=len(sizes)) - differ - 1
    scarce = spare < 0
    signature = [_mix(total[held | scarce[text]] ^ seed[held | scarce[text]])]
    texts = [text[held | scarce[text]]]
    one_out = scarce[owner]
    signature.append(_mix(total[at[one_out]] - salted[one_out] ^ seed[at[one_out]]))
    texts.append(owner[one_out])
    who = np.concatenate(texts)
    return np.concatenate(signature).view(np.int64), who, np.where(scarce, ALWAYS, spare)[who]


def _words(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("id"), F.transform(
        split_words(F.col(text_col), WHITE), lambda word: F.xxhash64(word)).alias("words"))


def _find_segments(words: DataFrame, size: int) -> DataFrame:
    """Per text a row with ``n``, its number of shingles, and the hash of its set; per segment a row without."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            value, owner = _shingles(batch.column(1), size)
            sizes = np.bincount(owner, minlength=len(ids))
            whole = np.zeros(len(ids), np.uint64)
            np.add.at(whole, owner, _mix(value))
            yield _rows(ids, lower=False, signature=whole.view(np.int64), spare=np.zeros(len(ids), int), n=sizes)
            # Equal sets of a batch look up their segments once, under the smallest id: later steps keep that one.
            by_id = np.argsort(ids, kind="stable")
            _, first = np.unique(whole[by_id], return_index=True)
            chosen = np.zeros(len(ids), bool)
            chosen[by_id[first]] = True
            value, owner = value[chosen[owner]], owner[chosen[owner]]
            for lower in (False, True):
                signature, text, spare = _segments(value, owner, np.where(chosen, sizes, 0), lower)
                for i in range(0, len(text), 500_000):
                    part = slice(i, i + 500_000)
                    yield _rows(ids[text[part]], lower=lower, signature=signature[part], spare=spare[part], n=None)

    return words.filter("id IS NOT NULL").mapInArrow(find, "id long, lower boolean, signature long, spare int, n int")


def _rows(ids: np.ndarray, lower: bool, signature: np.ndarray, spare: np.ndarray, n: np.ndarray | None) -> pa.RecordBatch:
    size = pa.nulls(len(ids), pa.int32()) if n is None else pa.array(n.astype(np.int32))
    columns = [pa.array(ids.astype(np.int64)), pa.array(np.full(len(ids), lower)), pa.array(signature), pa.array(spare.astype(np.int32)), size]
    return pa.RecordBatch.from_arrays(columns, names=["id", "lower", "signature", "spare", "n"])


def _looked_up(marks: DataFrame, extra: DataFrame) -> DataFrame:
    """The rarest segments by which each set can be found: id, signature. ``extra`` are further copies of other sets."""
    shared = marks.filter("n IS NULL").select(
        F.col("id").alias("doc"), "lower", "signature", "spare", "held")
    single = shared.join(extra, shared["doc"] == extra["id"], "left_anti")
    own = Window.partitionBy("doc", "lower")
    ranked = single.select("*", F.count("*").over(own).alias("shared"),
                           F.row_number().over(own.orderBy("held", "signature")).alias("place"))
    return ranked.filter(F.col("place") <= F.col("shared") - F.col("spare")).select(F.col("doc").alias("id"), "signature")


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    percent = round(100 * threshold)
    return pairs.join(left, "a").join(right, "b").withColumn("common", common).filter(
        100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b")


def _across(stars: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a centre, lie in different components of ``found`` and may still be similar.

    ``stars`` has the pairs of a centre (a) and a member (b). Two members differ by what one of them has apart from the
    centre and the other hasn't. What no other member has apart counts in any case, so most pairs needn't be formed.
    """
    everyone = stars.union(stars.select("a", F.col("a").alias("b")).distinct())
    members = everyone.join(found, everyone["b"] == found["node"], "left").select("a", "b", F.coalesce("component", "b").alias("component"))
    mixed = members.groupBy("a").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("a")
    centres = sets.groupBy(F.col("id").alias("a")).agg(F.min("shingles").alias("of_a"))
    added, lost = F.array_except("of_b", "of_a").alias("added"), F.array_except("of_a", "of_b").alias("lost")
    differences = stored(members.join(mixed, "a").join(centres, "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b").select(
        "a", "b", "component", F.xxhash64("of_b").alias("content"), F.size("of_b").alias("n"),
        (F.floor(F.size("of_a") / 12) + 1).alias("width"), added, lost), "differences")
    member = ["a", "b", "content"]
    alone = differences.select(*member, F.size("added").alias("n_added"), F.posexplode(F.concat("added", "lost")).alias("place", "shingle")).groupBy("a", "shingle").agg(
        F.count("*").alias("times"), F.min("b").alias("b"), F.min("content").alias("content"), F.min(F.col("place") < F.col("n_added")).alias("is_added")
    ).filter("times = 1").groupBy(*member).agg(F.count_if("is_added").alias("added_alone"), F.count_if(~F.col("is_added")).alias("lost_alone"))
    counts = differences.withColumns({"added": F.size("added"), "lost": F.size("lost")}).join(alone, member, "left").fillna(0, ["added_alone", "lost_alone"])
    each = stored(counts.withColumns({"apart": F.col("added") + F.col("lost"), "alone": F.col("added_alone") + F.col("lost_alone"),
                                      "added_shared": F.col("added") - F.col("added_alone"), "lost_shared": F.col("lost") - F.col("lost_alone")}), "members")

    # A similar set is at most a quarter of a set's size away. The member further from the centre looks for the nearer one.
    most = F.floor(F.col("n") / 4)
    nearest, furthest = F.greatest(F.col("apart") - most, F.lit(0)), F.least("apart", F.col("apart") - 2 * F.col("alone") + most)
    further = each.filter(F.col("alone") <= most).select(
        "a", F.col("b").alias("x"), F.col("component").alias("of_x"), F.col("n").alias("n_x"), F.col("apart").alias("apart_x"),
        F.col("added_shared").alias("added_x"), F.col("lost_shared").alias("lost_x"), F.explode(F.sequence(F.floor(nearest / F.col("width")), F.floor(furthest / F.col("width")))).alias("distance"))
    nearer = each.withColumn("distance", F.floor(F.col("apart") / F.col("width")))
    may_link = F.expr("""component <> of_x AND (apart < apart_x OR apart = apart_x AND b < x)
        AND 9 * (apart + apart_x - 2 * least(added_shared, added_x) - 2 * least(lost_shared, lost_x)) <= n + n_x""")
    return nearer.join(further, (nearer["a"] == further["a"]) & (nearer["distance"] == further["distance"]) & may_link).select(
        F.least("b", "x").alias("a"), F.greatest("b", "x").alias("b")).distinct()


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

    One row per row of ``documents`` with a (whole-number) id: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links. A
    text of fewer words is one shingle; a text without words is linked with
    nothing. An id with several texts is linked by each of them; rows with a
    NULL id are left out.
    """
    words = _words(documents, id_col, text_col)
    own = Window.partitionBy("signature", F.when(F.col("n").isNotNull(), F.col("id")))
    marks = stored(_find_segments(words, SHINGLE).withColumn("held", F.count("*").over(own))
                   .filter("held > 1 OR n IS NOT NULL"), "segments")
    sets = marks.filter("n IS NOT NULL").select("id", "n", F.col("signature").alias("content"))
    copies = sets.filter("n > 0").groupBy("content", "n").agg(F.min("id").alias("first"), F.count("*").alias("times")).filter("times > 1")
    copied = stored(sets.join(copies, ["content", "n"]).select("id", "first").distinct(), "copies")
    several = sets.groupBy("id").agg(F.min("content").alias("one"), F.max("content").alias("other")).filter("one <> other")
    extra = copied.filter("id <> first").select("id").join(several, "id", "left_anti")
    looked_up = stored(_looked_up(marks, extra), "looked-up")
    chosen = looked_up.select("id").distinct()
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(
        chosen, "id", "left_semi").dropDuplicates(["id", "text"])
    shingles = stored(_sets(_words(texts, "id", "text")), "shingles")

    in_segment = Window.partitionBy("signature")
    stars = stored(looked_up.select(F.min("id").over(in_segment).alias("a"), F.col("id").alias("b"))
                   .filter("a <> b").distinct(), "pairs")
    links = stored(_linked(stars, shingles, 0.8), "links")
    found = components(links)
    more = _linked(_across(stars, found, shingles), shingles, 0.8)
    final = components(links.union(more).union(copied.select(F.col("first").alias("a"), F.col("id").alias("b")).filter("a <> b")))
    return sets.join(final, sets["id"] == final["node"], "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _sets(words: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, owner = _shingles(batch.column(1), SHINGLE)
            ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=batch.num_rows)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))], names=["id", "shingles"])

    return words.mapInArrow(collect, "id long, shingles array<long>")


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with only the smallest id of each group of similar ones; rows with a NULL id stay."""
    other = unused_name(documents, "other")
    others = similar_documents(documents, id_col, text_col).filter(F.col("component_id") != F.col(id_col)).select(
        F.col(id_col).alias(other)).distinct()
    return documents.join(others, documents[id_col].cast("long") == F.col(other), "left_anti")
