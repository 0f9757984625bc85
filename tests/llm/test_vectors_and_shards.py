"""Whitening, sharding and alignment against plain versions. Texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import jobs, sharding, whitening


def _write(spark, tmp_path, name, rows, schema) -> str:
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def _vectors() -> list[tuple[int, list | None]]:
    random.seed(5)
    mix = [[random.gauss(0, 1) for _ in range(6)] for _ in range(6)]
    rows: list[tuple[int, list | None]] = []
    for _ in range(300):
        free = [random.gauss(0, 1) for _ in range(6)]
        rows.append((len(rows), [9.5 + sum(a * b for a, b in zip(line, free)) for line in mix]))
    copies = [(len(rows) + i, rows[7][1]) for i in range(200)]
    odd = [None, [None, 1.0, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    return rows + copies + [(1000 + i, vector) for i, vector in enumerate(odd)]


def test_whitened_vectors_equal_a_direct_computation(spark, tmp_path):
    rows = _vectors()
    data = _write(spark, tmp_path, "embeddings", rows, "vec_id long, embedding array<float>")
    steps = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 64).astype(int) for i, v in rows[:500]}
    points = np.array(sorted({tuple(x) for x in steps.values()}))
    n, total = len(points), points.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    found = jobs.whitened_vectors(spark, data).collect()
    assert len(found) == 500 * 6
    signs = {}
    for row in found:
        value, axis = values[-row.component], axes[:, -row.component]
        expected = float((steps[row.vec_id] - total / n) @ axis / np.sqrt(value))
        sign = signs.setdefault(row.component, 1 if expected * row.whitened > 0 else -1)
        assert row.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert (row.n, row.deviation) == (n, int(((n * steps[row.vec_id] - total) ** 2).sum()))
        assert row.explained == pytest.approx(value / values.sum()) and row.identity_error < 1e-9


def test_whitening_of_large_short_and_constant_vectors(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9]), (3, []), (4, [1e30, 0.0]), (4, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>").withColumn("Whitened", F.lit("old"))
    model = whitening.fit(table, "v", components=5)
    found = {row.id: row for row in whitening.whiten(table, model, "v").collect()}
    assert model.points == 4 and found[1].whitened[1] is None and len(found) == 4
    steps = [64 * 10 ** 9, -64 * 10 ** 9, 0, 1 << 40]
    assert int(found[2].deviation) == (4 * steps[1] - sum(steps)) ** 2
    same = spark.createDataFrame([(1, [2.0]), (2, [2.0])], "id long, v array<double>")
    alone = whitening.fit(same, "v")
    assert [row.whitened for row in whitening.whiten(same, alone, "v").collect()] == [[None], [None]]


def test_tables_without_vectors_or_texts(spark, tmp_path):
    _write(spark, tmp_path, "embeddings", [(1, None)], "vec_id long, embedding array<float>")
    data = _write(spark, tmp_path, "documents", [], "doc_id long, text string")
    for job in (jobs.whitened_vectors, jobs.document_shards, jobs.aligned_tokens):
        assert job(spark, data).collect() == []


def test_shards_hold_equal_bytes_and_keep_equal_texts_together(spark, tmp_path):
    random.seed(2)
    texts = [None, "", *["é" * random.randrange(1, 400) + str(i // 3) for i in range(3000)], *["a common notice"] * 9000, "x" * 20_000]
    data = _write(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    rows = jobs.document_shards(spark, data, shards=8).collect()
    sizes, slots, places = Counter(), {}, {}
    for row in rows:
        text = texts[row.doc_id]
        assert row["size"] == len((text or "").encode()) + 1
        sizes[row.shard] += row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
        places.setdefault(text, set()).add(row.shard)
    assert sorted(row.doc_id for row in rows) == list(range(len(texts))) and set(sizes) == set(range(8))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values()) / 8
    assert [text for text, shards in places.items() if len(shards) > 1] == ["a common notice"]


def test_sharding_keeps_other_columns_and_repeated_rows(spark, tmp_path):
    rows = [(1, "one", "a", 7), (1, "one", "a", 7), (None, None, "b", 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key string, Shard int")
    sharded = sharding.assign_shards(table, shards=2)
    assert sharded.columns == ["doc_id", "text", "key", "size", "shard", "slot"]
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((row.key, row["size"]) for row in written.collect()) == [("a", 4), ("a", 4), ("b", 1)]
    assert written.select("shard", "slot").distinct().count() == 3


def _plain_groups(text: str, first: Tokenizer, second: sentencepiece.SentencePieceProcessor) -> list[tuple[list[int], list[int]]]:
    """Groups by walking both token lists; tokens of ASCII texts only, whose characters are bytes."""
    a = first.encode(" " + text, add_special_tokens=False)
    ends_a = {end: i + 1 for i, (_, end) in enumerate(a.offsets)}
    b, ends_b, at = second.encode(text), {}, 0
    for i, token in enumerate(b):
        at += 1 if second.is_byte(token) else len(second.id_to_piece(token))
        ends_b[at] = i + 1
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append((a.ids[i:ends_a[end]], b[j:ends_b[end]]))
        i, j = ends_a[end], ends_b[end]
    return groups


def test_aligned_tokens_equal_a_plain_walk(spark, tmp_path):
    random.seed(4)
    words = ["the", "unbelievable", "x1=2;", "\n\n", "antidisestablishment", "  ", "AAAAAAAAAA", "<|endoftext|>", "<s>", "don't", "\t"]
    texts = ["".join(random.choice(words) + random.choice(["", " "]) for _ in range(random.randrange(1, 60))) for _ in range(80)]
    texts += ["a" * 5000, None, "", "a ▁ b", texts[0]]
    data = _write(spark, tmp_path, "documents", list(enumerate(texts)), "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = {row.doc_id: row for row in jobs.aligned_tokens(spark, data).collect()}
    assert len(found) == len(texts)
    groups = {i: _plain_groups(text, first, second) for i, text in enumerate(texts) if text and text.isascii()}
    links = {i: Counter(pair for a, b in found_groups for pair in product(a, b)) for i, found_groups in groups.items()}
    texts_of = Counter(pair for of_text in links.values() for pair in of_text)
    for i in groups:
        row, written = found[i], ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[i])
        assert row.groups_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert (row.n_groups, row.n_links) == (len(groups[i]), links[i].total())
        assert row.count_sum == sum(times * texts_of[pair] for pair, times in links[i].items())
        best = {}
        for (of_a, _), count in texts_of.items():
            best[of_a] = max(best.get(of_a, 0), count)
        assert row.n_best == sum(times for pair, times in links[i].items() if texts_of[pair] == best[pair[0]])
    assert all(tuple(found[i])[1:] == (0, 0, 0, 0, 0, 0, "") for i in (81, 82, 83))
    assert found[0].groups_sha256 == found[84].groups_sha256
