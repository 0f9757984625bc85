"""Token ids in length-delimited binary files, with an index of offsets.

A record is framed as::

    8 bytes  length of the payload          4 bytes  masked checksum of these 8 bytes
    payload: 8 bytes document id, 1 byte width of a token id (2 or 4), token ids
    4 bytes  masked checksum of the payload 1 byte   line feed

Integers are little-endian. A checksum is the CRC-32, rotated right by 15 bits
plus a constant, so that data which itself holds checksums is told apart.
Records follow each other in ascending order of document id, within a file and
from file to file. The index gives every record's file and offset, so that a
reader can take them in any order.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from typing import BinaryIO
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.text import map_texts, runs

MASK = 0xA282EAD8
HEAD, BODY, CHECK = struct.Struct("<QI"), struct.Struct("<qB"), struct.Struct("<I")
NO_ID = -(1 << 63)  # stands for a NULL document id
REMEMBERED = 250_000  # words whose ids a Python worker keeps, about 200 bytes each


def masked(data: bytes) -> int:
    value = crc32(data)
    return ((value >> 15 | value << 17) + MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record without its closing line feed; ``ids`` has ``width`` bytes for each token id."""
    payload = BODY.pack(NO_ID if doc_id is None else doc_id, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, CHECK.pack(masked(length)), payload, CHECK.pack(masked(payload))))


def read_record(file: BinaryIO | memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """The document id, token ids and end of the record at ``offset`` of an open file or its content.

    Raises ``ValueError`` where a checksum doesn't fit the data.
    """
    def take(start: int, size: int) -> bytes | memoryview:
        if isinstance(file, memoryview):
            return file[start:start + size]
        file.seek(start)
        return file.read(size)

    head = take(offset, HEAD.size)
    length, check = HEAD.unpack(head)
    if masked(head[:8]) != check:
        raise ValueError(f"damaged record length at offset {offset}")
    payload = take(offset + HEAD.size, length)
    end = offset + HEAD.size + length
    if masked(payload) != CHECK.unpack(take(end, CHECK.size))[0]:
        raise ValueError(f"damaged record at offset {offset}")
    doc_id, width = BODY.unpack(payload[:BODY.size])
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload, f"<u{width}", offset=BODY.size), end + CHECK.size + 1


class WordEncoder:
    """Encodes texts with a tokenizer that treats words between spaces apart, each distinct word once."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array(end_id, self.kind).tobytes()
        self.seen: dict[str, bytes] = {}
        self.closing = np.zeros(max(self.tokenizer.get_vocab_size(), end_id + 1), bool)  # tokens that end a word
        self.closing[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word by itself."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return runs(np.fromiter(chain.from_iterable(ids), self.kind), np.fromiter(map(len, ids), np.int64, len(ids)))

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """The same for words of letters only: as one text, which is faster, cut after each token that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        ends = np.flatnonzero(self.closing[ids]) + 1
        # The tokenizer may know fewer letters than Python, and cut a word at others.
        return runs(ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_words(words)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids with the end id, ``kind.itemsize`` bytes each."""
        if len(self.seen) > REMEMBERED:
            # Words met first are mostly the frequent ones.
            self.seen = dict(islice(self.seen.items(), REMEMBERED // 2))
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
        places = cut.flatten().dictionary_encode()
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.seen]
        # The tokenizer cuts off a closing comma or full stop and ignores case; so the words before them are encoded once.
        stems = {word: _stem(word) for word in new}
        words = list(({stem for stem, _ in stems.values()} | {",", ".", ""}) - self.seen.keys())
        letters = [word for word in words if _is_letters(word)]
        for encode, part in ((self._encode_letters, letters), (self._encode_words, list(set(words).difference(letters)))):
            for first in range(0, len(part), 5_000):
                some = part[first:first + 5_000]
                self.seen.update(zip(some, encode(some)))
        self.seen.update({word: self.seen[stem] + self.seen[mark] for word, (stem, mark) in stems.items()})
        # Lay the ids of the distinct words end to end, and gather them from there for each place of a word.
        ids = [self.seen[word] for word in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        at = places.indices.to_numpy()
        counts, starts = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        stream = np.frombuffer(b"".join(ids), self.kind)[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        for first, after in pairwise(ends[cut.offsets.to_numpy()].tolist()):
            yield stream[first:after].tobytes() + self.end


def _is_letters(word: str) -> bool:
    # Lower-casing can put a combining mark after a letter.
    return word.isalpha() and (word.isascii() or normalize("NFC", word).lower().isalpha())


def _stem(word: str) -> tuple[str, str]:
    stem, mark = (word[:-1], word[-1]) if word[-1:] in (",", ".") else (word, "")
    # A closing comma belongs to a mark before it.
    if mark and not _is_letters(stem):
        stem, mark = word, ""
    return (stem.lower() if stem.isascii() else stem), mark


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that it knows the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordEncoder(definition, end_id)


def write_token_records(documents: DataFrame, definition: str, path: str, end_id: int, id_col: str = "doc_id",
                        text_col: str = "text", records_per_file: int = 20_000) -> None:
    """Write the token ids of every whole text to new files in ``path``, and the offset index beside them.

    ``definition`` is the tokenizer's JSON text; ``end_id`` closes each
    document. A NULL or empty text has the end only; NULL ids come first;
    repeated rows each get a record. ``path`` must not exist yet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def prepare() -> Callable[[list, list], dict[str, list]]:
        encoder = _encoder(shared.value, end_id)
        return lambda doc_ids, texts: {"record": [frame(doc_id, ids, encoder.kind.itemsize) for doc_id, ids in zip(
            doc_ids, encoder.encode([text or "" for text in texts]))]}

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
    records = map_texts(ordered, ["id", "text"], [], "record binary", prepare, block_bytes=2_000_000)
    # The text writer puts out the bytes of a string as they are, with a line feed after each.
    records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", records_per_file).text(f"{path}/records")
    read_token_records(documents.sparkSession, path, with_ids=False).write.parquet(f"{path}/index")


def read_token_records(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every record: file, offset, doc_id, n_tokens, first_token (its place in the file) and token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers.
    """
    schema = "file string, offset long, doc_id long, n_tokens long, first_token long" + ", token_ids binary" * with_ids

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                data, offset, tokens, rows = memoryview(content.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, end = read_record(data, offset)
                    rows.append((name.as_py(), offset, doc_id, len(ids), tokens, *[ids.astype("<u4").tobytes()] * with_ids))
                    offset, tokens = end, tokens + len(ids)
                    if len(rows) == 1000 or offset == len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)
                        rows = []

    kinds = [pa.string(), *[pa.int64()] * 4, *[pa.binary()] * with_ids]
    names = [part.split()[0] for part in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    return files.select(F.regexp_extract("path", "[^/]+$", 0), "content").mapInArrow(parse, schema)


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each file, the number of tokens in the files before it, from the index."""
    totals = spark.read.parquet(f"{path}/index").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    # One row per file, by the numbers in its name: the task, and the file of that task, which has three digits or more.
    place = [F.regexp_extract("file", pattern, 1).cast("int") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
