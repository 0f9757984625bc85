"""Byte-level BPE encoding and decoding by replaying merges over many texts at once.

The distinct pieces of a block of documents are laid out as sequences of
bytes, with an index from each pair of neighbouring tokens to the places where
it stands. Merges are applied in rank order, each to all places of its pair;
only the pairs beside a merged place change. Every document then takes the
tokens of its pieces. A task needs no data from other tasks, so nothing is
shuffled and a frequent piece costs no more than a rare one.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.text import map_texts, runs

# How a text is cut into pieces, each encoded by itself.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces whose tokens a Python worker remembers, about 200 bytes each.
REMEMBERED = 300_000

def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file: lines of base64-coded bytes and their rank, some 50,000."""
    return "\n".join(row[0] for row in spark.read.text(path).collect())


@lru_cache(maxsize=2)
def parse_ranks(vocabulary: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, vocabulary.split("\n")))}


class Merges:
    """All pairs of tokens that a vocabulary merges, sorted by their code, with the ranks they become."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        rank_of = ranks.get
        found = sorted((left << 32 | right, rank) for name, rank in ranks.items() for i in range(1, len(name))
                       if (left := rank_of(name[:i])) is not None and (right := rank_of(name[i:])) is not None)
        self.codes = np.array([code for code, _ in found] + [np.iinfo(np.int64).max])
        self.ranks = [rank for _, rank in found]
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces, one after the other, and the number of tokens of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes + 1) - 1  # a border after each piece, which no merge crosses
        tokens = np.full(int((sizes + 1).sum()) + 1, -1)
        inside = np.ones(len(tokens), bool)
        inside[ends] = inside[-1] = False
        tokens[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[tuple[int, int]] = []

        def enter(places: np.ndarray) -> None:
            """Put the pairs that begin at ``places`` into the index, if they can merge."""
            right = tokens[after[places]]
            codes = np.where(right < 0, -1, tokens[places] << 32 | right)
            pairs = np.searchsorted(self.codes, codes)
            merges = self.codes[pairs] == codes
            pairs, places = pairs[merges], places[merges]
            if not len(pairs):
                return
            order = np.argsort(pairs, kind="stable")
            pairs, places = pairs[order], places[order]
            starts = np.flatnonzero(np.diff(pairs, prepend=-1)).tolist()
            for pair, start, end in zip(pairs[starts].tolist(), starts, [*starts[1:], len(pairs)]):
                if pair in index:
                    index[pair].append(places[start:end])
                else:
                    index[pair] = [places[start:end]]
                    heapq.heappush(waiting, (self.ranks[pair], pair))

        enter(np.flatnonzero(tokens[:-1] >= 0))
        while waiting:
            rank, pair = heapq.heappop(waiting)
            places = np.concatenate(index.pop(pair))
            left, right = divmod(int(self.codes[pair]), 1 << 32)
            # A merge of lower rank may have taken one of the two.
            places = places[(tokens[places] == left) & (tokens[after[places]] == right)]
            if left == right:
                places = _apart(np.unique(places), after)
            if not len(places):
                continue
            other = after[places]
            tokens[places], tokens[other] = rank, -2
            after[places] = after[other]
            before[after[places]] = places
            start = before[places]
            enter(np.concatenate((places, start[(start >= 0) & (tokens[start] >= 0)])))
        number = np.cumsum(tokens == -1)[tokens >= 0]
        return tokens[tokens >= 0], np.bincount(number, minlength=len(pieces))


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places that follow each other, as in "aaa", every second one from the left."""
    kept, taken = [], -1
    for place, other in zip(places.tolist(), after[places].tolist()):
        if place != taken:
            kept.append(place)
            taken = other
    return np.array(kept, np.int64)


class Encoder:
    """Encodes blocks of texts and remembers the tokens of pieces it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES) -> None:
        self.merges = Merges(ranks)
        self.cut = regex.compile(pattern).findall
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids, four bytes each."""
        if len(self.seen) > REMEMBERED:
            # Pieces met first are mostly the frequent ones.
            self.seen = dict(islice(self.seen.items(), REMEMBERED // 2))
        cut = [self.cut(text) for text in texts]
        new = list(set().union(*cut) - self.seen.keys())
        tokens, counts = self.merges.replay([piece.encode() for piece in new])
        self.seen.update(zip(new, runs(tokens.astype("<u4"), counts)))
        tokens_of = self.seen.__getitem__
        for pieces in cut:
            yield b"".join(map(tokens_of, pieces))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that it knows the pieces of earlier ones."""
    return Encoder(parse_ranks(vocabulary))


def encode_documents(documents: DataFrame, vocabulary: str, text_col: str = "text", to: str = "token_ids",
                     keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) and the token ids of each whole text.

    ``to`` holds the ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``) and takes the place of a column of that
    name. A NULL or empty text has no ids; repeated rows each keep their row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[list], dict[str, list]]:
        encoder = _encoder(shared.value)
        return lambda texts: {to: list(encoder.encode([text or "" for text in texts]))}

    return map_texts(documents, [text_col], documents.columns if keep is None else keep, f"`{to}` binary", prepare)


def decode_documents(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for in ``to``; NULL ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare() -> Callable[[list], dict[str, list]]:
        name = {rank: name for name, rank in parse_ranks(shared.value).items()}.__getitem__
        return lambda rows: {to: [b"".join(map(name, memoryview(ids or b"").cast("I"))) for ids in rows]}

    return map_texts(encoded, [ids_col], encoded.columns, f"`{to}` binary", prepare)
