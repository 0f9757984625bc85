"""Language-model scores from a log-frequency Bloom filter.

The model interpolates word pairs with single words. Every word and every pair
of the training texts is counted and kept, however rare. Pairs go into Bloom
filters on a logarithmic scale: a pair of level q is entered q times, once for
each level, and probes for level 1, 2, ... until one fails give the level back.

The filters grow with the corpus, so no worker holds all of them. A hash deals
words and pairs into buckets of bounded size, each with a filter for its pairs
and exact counts of its words. To score texts, each block of them asks every
bucket once for all that it needs from there.

With the count c and the number of training tokens N and of distinct ones V::

    P(w | h) = (c(h w) + PRIOR * P(w)) / (c(h) + PRIOR)
    P(w)     = (c(w) + 1) / (N + V + 1)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from pricelens.llm.components import stored
from pricelens.llm.text import WHITE, runs, split_words
from pricelens.session import shared_dir

END = -1  # the token that closes a text
BASE = 1.5  # ratio of neighbouring count levels
BITS, PROBES = 14, 8  # bits for each entry and places it sets: about one false answer in 600
PRIOR = 100.0
BUCKET_BYTES = 4_000_000  # of training text for each bucket
BLOCK_TOKENS = 1_000_000
REGION_BITS = 1 << 18
TOGETHER = 8_192  # keys entered or looked up at a time
WORD, PAIR = 1, 2
ANSWER = {WORD: np.int64, PAIR: np.uint8}
ASKED = "block long, bucket int, kind byte, keys binary"


@dataclass
class Model:
    """A trained model; ``buckets`` has one row for each of its ``number`` buckets that holds anything."""

    buckets: DataFrame
    number: int
    tokens: int
    words: int


def _mix(value: np.ndarray) -> np.ndarray:
    value = value.astype(np.uint64, copy=True)
    value ^= value >> np.uint64(31)
    value *= np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    return value ^ value >> np.uint64(32)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    return _mix(first.view(np.uint64) * np.uint64(3) + _mix(second.view(np.uint64)))


def _dealt(keys: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of keys by bucket, the buckets that have any, and where each begins in that order."""
    bucket = _mix(keys.view(np.uint64)) % np.uint64(number)
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    return order, present.astype(np.int32), np.append(starts, len(keys))


def _packed(kind: int, keys: np.ndarray) -> np.ndarray:
    """Words keep their whole hash; within its bucket, 32 bits tell a pair from others as well as the filter does."""
    return keys.view(np.int64) if kind == WORD else (keys >> np.uint64(32)).astype(np.uint32)


def _places(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """The bits that the probes of pairs at a level look at, one probe after another.

    All bits of a pair lie in one region of the filter, and regions follow the
    order of the pairs. Sorted pairs therefore go through the filter from its
    start to its end, within a processor's cache.
    """
    regions = max(1, bits // REGION_BITS)
    size, low = np.uint64(bits // regions), np.uint64(32)
    keys = keys.astype(np.uint64)
    start = (keys * np.uint64(regions) >> low) * size
    seeds = _mix(keys << np.uint64(8) | np.uint64(level))
    step = seeds >> low | np.uint64(1)
    for _ in range(PROBES):
        yield (start + ((seeds & np.uint64(0xFFFFFFFF)) * size >> low)).view(np.int64)
        seeds += step


def fill_filter(keys: np.ndarray, counts: np.ndarray, width: int = BITS) -> np.ndarray:
    """A filter, as bytes, with each key once for every level up to that of its count."""
    levels = (np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64) + 1
    bits = np.zeros(-(-max(int(levels.sum()) * width, 64) // 8) * 8, bool)
    for start in range(0, len(keys), TOGETHER):
        part, of_part = keys[start:start + TOGETHER], levels[start:start + TOGETHER]
        for level in range(int(of_part.max())):
            for places in _places(part[of_part > level], level, len(bits)):
                bits[places] = True
    return np.packbits(bits, bitorder="little")


def probe_levels(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The level of each key in a filter; 0 if absent."""
    levels = np.zeros(len(keys), np.uint8)
    for start in range(0, len(keys), TOGETHER):
        active, level = np.arange(start, min(start + TOGETHER, len(keys))), 0
        while len(active):
            held = np.ones(len(active), bool)
            for places in _places(keys[active], level, 8 * len(filled)):
                held &= filled[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0
            active, level = active[held], level + 1
            levels[active] = level
    return levels


def count_of(levels: np.ndarray) -> np.ndarray:
    """The middle of the whole numbers that share a level, which is exact up to three."""
    return np.where(levels > 0, (np.ceil(BASE ** (levels - 1.0)) + np.ceil(BASE ** levels) - 1) / 2, 0)


def _tokens(text: Column) -> Column:
    return F.concat(F.transform(split_words(text, WHITE), lambda word: F.xxhash64(word)), F.array(F.lit(END).cast("long")))


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices with about ``BLOCK_TOKENS`` tokens in their last column, or with one longer text."""
    for batch in batches:
        ends = np.cumsum(batch.column(batch.num_columns - 1).value_lengths().to_numpy())
        start = 0
        while start < batch.num_rows:
            held = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, held + BLOCK_TOKENS, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _inner(lengths: np.ndarray) -> np.ndarray:
    """The places of all tokens that another one of their text follows."""
    follows = np.ones(int(lengths.sum()), bool)
    follows[np.cumsum(lengths) - 1] = False
    return np.flatnonzero(follows)


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate(counts), len(distinct)).astype(np.int64)


def train(documents: DataFrame, text_col: str = "text", width: int = BITS) -> Model:
    """Count all words and pairs of ``documents``; filters get ``width`` bits for each entry.

    A NULL or empty text holds the closing token only; an empty table gives a
    model of no tokens.
    """
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    number = max(1, -(-size // BUCKET_BYTES))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _in_blocks(batches):
            words = block.column(0).flatten().to_numpy()
            at = _inner(block.column(0).value_lengths().to_numpy())
            for kind, keys in ((WORD, words), (PAIR, _pair(words[at], words[at + 1]))):
                distinct, times = np.unique(keys, return_counts=True)
                order, buckets, starts = _dealt(distinct, number)
                keys, times = _packed(kind, distinct[order]), times[order].astype(np.uint32)
                parts = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets), pa.array(np.full(len(buckets), kind, np.int8)), pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array([times[a:b].tobytes() for a, b in parts], pa.binary())], names=["bucket", "kind", "keys", "times"])

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for kind, dtype in ((WORD, np.int64), (PAIR, np.uint32)):
            rows = group[group["kind"] == kind]
            found[kind] = _sum_by_key([np.zeros(0, dtype), *[np.frombuffer(k, dtype) for k in rows["keys"]]],
                                      [np.zeros(0, np.uint32), *[np.frombuffer(t, np.uint32) for t in rows["times"]]])
        words, counts = found[WORD]
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "words": [words.tobytes()], "counts": [counts.tobytes()],
                             "pairs": [fill_filter(*found[PAIR], width).tobytes()], "n_tokens": [counts.sum()], "n_words": [len(words)]})

    counted = documents.select(_tokens(F.col(text_col)).alias("words")).mapInArrow(count, "bucket int, kind byte, keys binary, times binary")
    buckets = stored(counted.groupBy("bucket").applyInPandas(
        fill, "bucket int, words binary, counts binary, pairs binary, n_tokens long, n_words long"), "language-model")
    total = buckets.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return Model(buckets, number, total[0] or 0, total[1] or 0)


def _stored_by_block(blocks: DataFrame) -> DataFrame:
    """``blocks`` with a number each, written in as many buckets of it as a shuffle has partitions.

    They are then joined with their answers without being shuffled themselves.
    """
    spark, name = blocks.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (blocks.withColumn("block", F.monotonically_increasing_id()).write.bucketBy(buckets, "block").sortBy("block")
     .option("path", f"{shared_dir(spark)}/{name}").saveAsTable(name))
    return spark.table(name)


def _keys_of(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's distinct pairs, the places of their second words, and which pair stands at each."""
    at = _inner(lengths)
    pairs, back = np.unique(tokens[at].astype(np.int64) * len(words) + tokens[at + 1], return_inverse=True)
    return _pair(words[pairs // max(len(words), 1)], words[pairs % max(len(words), 1)]), at + 1, back


def _look_up(asked: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
    """Counts of the words and levels of the pairs that blocks ask one bucket for.

    Each distinct key of all blocks is looked up once, in one go. Blocks and
    buckets both grow with a corpus, so that one asks the other for few keys.
    """
    if len(bucket):
        words, counts = (np.frombuffer(bucket[c].iloc[0], np.int64) for c in ("words", "counts"))
        filled = np.frombuffer(bucket["pairs"].iloc[0], np.uint8)
    found = []
    for kind, dtype in ((WORD, np.int64), (PAIR, np.uint32)):
        rows = asked.loc[asked["kind"] == kind, ["block", "bucket", "kind", "keys"]]
        wanted = np.frombuffer(b"".join(rows["keys"]), dtype)
        if not len(bucket) or kind == WORD and not len(words):
            answer = np.zeros(len(wanted), np.int64)
        elif kind == PAIR:
            distinct, back = np.unique(wanted, return_inverse=True)
            answer = probe_levels(filled, distinct)[back]
        else:
            at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
            answer = np.where(words[at] == wanted, counts[at], 0)
        sizes = rows["keys"].map(len).to_numpy(np.int64) // wanted.itemsize
        found.append(rows.assign(keys=list(runs(answer.astype(ANSWER[kind]), sizes))))
    return pd.concat(found)


def score(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, one row per row of ``documents``.

    Columns: the id, ``n_tokens`` (with the closing one), ``n_known`` (tokens
    seen in training), ``base_score`` (single words only) and ``score`` (the
    model). Repeated rows each keep their row.
    """
    number, total = model.number, model.tokens + model.words + 1
    id_field = StructField("id", documents.schema[id_col].dataType)
    text = StructType([id_field, *StructType.fromDDL("length int")])
    blocks_schema = StructType([StructField("texts", ArrayType(text)), *StructType.fromDDL("words array<long>, tokens array<int>")])
    as_arrow = to_arrow_schema(blocks_schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _in_blocks(batches):
            words, tokens = np.unique(block.column(1).flatten().to_numpy(), return_inverse=True)
            texts = pa.StructArray.from_arrays([block.column(0), block.column(1).value_lengths().cast(pa.int32())], names=["id", "length"])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c).cast(field.type) for c, field in zip(
                (texts, pa.array(words), pa.array(tokens.astype(np.int32))), as_arrow)], names=blocks_schema.names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths, words, tokens = (batch.column(c).slice(i, 1).flatten().to_numpy() for c in (1, 2, 3))
                for kind, keys in ((WORD, words), (PAIR, _keys_of(words, tokens, lengths)[0])):
                    order, buckets, starts = _dealt(keys, number)
                    packed = _packed(kind, keys[order])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(buckets), batch.column(0)[i].as_py())), pa.array(buckets), pa.array(np.full(len(buckets), kind, np.int8)),
                        pa.array([packed[a:b].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())], pa.binary())],
                        names=["block", "bucket", "kind", "keys"])

    def answered(answers: pa.Table, kind: int, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), ANSWER[kind])
        parts = answers.filter(pc.equal(answers["kind"], kind)).sort_by("bucket")["keys"].to_pylist()
        found[_dealt(keys, number)[0]] = np.frombuffer(b"".join(parts), ANSWER[kind])
        return found

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        """The scores of one block's texts; blocks are taken one by one, however many a task has."""
        texts, words, tokens = (block[name].combine_chunks().flatten() for name in blocks_schema.names)
        ids, lengths = texts.flatten()
        lengths, words, tokens = lengths.to_numpy(), words.to_numpy(), tokens.to_numpy()
        pairs, second, which = _keys_of(words, tokens, lengths)
        count = answered(answers, WORD, words)[tokens]
        alone = (count + 1) / total
        seen = np.minimum(count_of(answered(answers, PAIR, pairs).astype(float))[which], np.minimum(count[second], count[second - 1]))
        after = alone.copy()
        after[second] = (seen + PRIOR * alone[second]) / (count[second - 1] + PRIOR)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        sums = [np.bincount(owner, values, len(lengths)) for values in (count > 0, np.log10(alone), np.log10(after))]
        return pa.Table.from_arrays([ids, pa.array(lengths.astype(np.int64)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                    names=[id_col, "n_tokens", "n_known", "base_score", "score"])

    tokens = documents.select(F.col(id_col).alias("id"), _tokens(F.col(text_col)).alias("tokens"))
    blocks = _stored_by_block(tokens.mapInArrow(read, blocks_schema))
    asked = blocks.select("block", "texts.length", "words", "tokens").mapInArrow(ask, ASKED)
    answers = asked.groupBy("bucket").cogroup(model.buckets.groupBy("bucket")).applyInPandas(_look_up, ASKED)
    result = StructType([StructField(id_col, id_field.dataType), *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, result)
