"""Training-data jobs on single texts, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm import bpe, contamination, fingerprints, language_model, records
from pricelens.llm.extraction import extract_main_text, main_text
from pricelens.session import new_location

TEXTS = ["", None, "one", "The cat sat on the mat. The cat sat!", "aaaaaaa  bbb\n\n\tx", "déjà vu — ça va ? 日本語 12345 don't İ, É, x.",
         "word " * 3000, "The cat sat on the mat. The cat sat!"]
SCHEMA = "doc_id long, text string, id string, word string"


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with NULL, empty, repeated and long ones, and columns named like those the jobs use inside."""
    return spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(TEXTS)] + [(7, TEXTS[7], "x", None)], SCHEMA)


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_main_text_leaves_page_furniture_out(spark):
    body = "The museum opens its new wing today, after four years of work. Visitors can see the collection, free of charge."
    page = (f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy now, cheap.</div><article><h1>New  wing</h1>"
            f"<p>{body}<p>It was &lt;planned&gt; in 2020, and the city paid for most of it.</article><footer>&copy; us</footer>")
    assert main_text(page) == f"New wing\n\n{body}\n\nIt was <planned> in 2020, and the city paid for most of it."
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(rows).collect()}
    assert got[2] == got[3] == ("", 0) and got[1][1] == len(got[1][0])
    assert extract_main_text(rows.limit(0)).count() == 0


def test_main_text_of_other_layouts():
    long = "The museum opens its new wing today, after four years of work. Visitors can see the collection, free of charge."
    menu = "<div class='links'><a href='/'>Home</a> <a href='/a'>About the museum</a></div>"
    reply = "<div id='comments'><article class='comment'><p>" + "I liked it, a lot. " * 40 + "</p></article></div>"
    for wrapper in ("<div class='layout has-sidebar'>", "<form id='page'>"):
        assert main_text(f"<body>{menu}{wrapper}<article><h1>New wing</h1><p>{long}</article>{reply}") == f"New wing\n\n{long}"
        assert main_text(f"<body>{menu}{wrapper}<div><h1>New wing</h1><div class='body'><p>{long}</div></div>{reply}") == f"New wing\n\n{long}"
    sections = f"<div class='a'><p>{long}<p>{long}</div><div class='b'><p>Open daily.</div><div class='c'><p>{long}</div>"
    assert main_text(f"<body>{menu}<div class='page'><h1>New wing</h1><div class='body'>{sections}</div></div><footer>&copy; us</footer>") == "\n\n".join(
        ["New wing", long, long, "Open daily.", long])
    assert main_text("just some text, without any element.") == "just some text, without any element."


def test_byte_tokens_equal_the_reference_encoder_and_decode_back(spark, documents):
    vocabulary = bpe.read_vocabulary(spark, f"file://{_file('byte_bpe_multi_50k.tiktoken')}")
    plain = tiktoken.Encoding("plain", pat_str=bpe.PIECES, mergeable_ranks=bpe.parse_ranks(vocabulary), special_tokens={})
    rows = bpe.decode_documents(bpe.encode_documents(documents, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS) + 1 and rows[0].id == "x"
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_token_records_come_back_in_order_and_damage_is_noticed(spark, documents):
    definition = open(_file("word_bpe_49k.json"), encoding="utf-8").read()
    path = new_location(spark, "records")
    records.write_token_records(documents, definition, path, 2, records_per_file=3)
    rows = records.read_token_records(spark, path).join(records.file_starts(spark, path), "file").orderBy(
        F.col("file_start") + F.col("first_token")).collect()
    plain = Tokenizer.from_file(_file("word_bpe_49k.json"))
    assert [r.doc_id for r in rows] == [*range(len(TEXTS)), 7]
    start = 0
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert row.file_start + row.first_token == start
        start += len(ids)
    record = records.frame(5, b"\x01\x00\x02\x00", 2) + b"\n"
    assert records.read_record(memoryview(record), 0)[1].tolist() == [1, 2]
    with pytest.raises(ValueError, match="damaged"):
        records.read_record(memoryview(record[:-8] + b"\xff" + record[-7:]), 0)


def test_words_encoded_together_equal_the_tokenizer():
    random.seed(4)
    letters = [c for c in map(chr, [*range(32, 0x250), *range(0x300, 0x370), *range(0x1100, 0x1200), *range(0x4E00, 0x4F00)]) if c.isprintable()]
    words = ["".join(random.choices(letters, k=random.randrange(6))) + random.choice(["", ",", "."]) for _ in range(3000)]
    texts = ["", " ", "a  b\n\n c,", *[" ".join(random.choices(words, k=40)) for _ in range(500)]]
    definition = open(_file("word_bpe_49k.json"), encoding="utf-8").read()
    encoder, plain = records.WordEncoder(definition, 2), Tokenizer.from_str(definition)
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, encoder.kind).tolist() == plain.encode(text, add_special_tokens=False).ids + [2]


def test_contamination_equals_a_plain_search(spark):
    words = [f"w{i}" for i in range(60)]
    items = [("a", " ".join(words[:20])), ("b", "Short, item!"), ("c", None), ("d", "")]
    texts = ["x y " + " ".join(words[3:17]).upper() + " z", "a short item; a SHORT item", " ".join(words[:12]), None, "", "x " * 500 + "short item"]
    documents = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
           for r in contamination.find_contamination(documents, benchmark).collect()}
    assert got == {(0, 17, 14, ("a",), True), (1, 6, 4, ("b",), True), (None, 6, 4, ("b",), True), (2, 12, 0, (), False),
                   (3, 0, 0, (), False), (4, 0, 0, (), False), (5, 502, 2, ("b",), False)}
    assert contamination.find_contamination(documents, benchmark).count() == documents.count()
    kept = contamination.drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 5}
    clashing = documents.selectExpr("*", "1 AS __id", "2 AS __hash", "3 AS __spans")
    assert {r.doc_id for r in contamination.drop_contaminated(clashing, benchmark).collect()} == {2, 3, 4, 5}
    assert contamination.cut_contamination(clashing, benchmark).columns == clashing.columns
    cut = {r.doc_id: r.text for r in contamination.cut_contamination(documents, benchmark).collect()}
    assert cut[0] == "x y z" and cut[1] == "a; a" and cut[2] == texts[2] and cut[3] is None
    assert contamination.find_contamination(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_fingerprints_add_up_and_tell_how_alike_texts_are(spark):
    lines = [f"Line {i} of the text." for i in range(40)]
    table = spark.createDataFrame([("\n".join(lines), "\n".join(lines[:30]), "\n".join(lines[30:]), "\n".join(reversed(lines)), None)],
                                  "whole string, most string, rest string, turned string, nothing string")
    for name in table.columns:
        table = fingerprints.with_fingerprint(table, name, f"f_{name}")
    whole, most, rest, turned, nothing = (F.col(f"f_{name}") for name in ("whole", "most", "rest", "turned", "nothing"))
    row = table.select((fingerprints.combine(most, rest) == whole).alias("sum"), (fingerprints.combine(whole, rest, -1) == most).alias("difference"),
                       (whole == turned).alias("order"), fingerprints.likeness(whole, most).alias("near"),
                       fingerprints.likeness(most, rest).alias("far"), F.array_max(nothing).alias("empty")).first()
    assert row["sum"] and row["difference"] and row["order"] and row["empty"] == 0
    assert 0.5 < row["near"] < 1 and row["far"] < 0.3


def test_likeness_of_very_long_texts(spark):
    lines = F.transform(F.sequence(F.lit(1), F.lit(50_000)), lambda i: F.concat(F.lit("Line "), i.cast("string")))
    table = spark.range(4).select(F.transform(lines, lambda line: F.concat(line, F.lit(" of "), F.col("id").cast("string"))).alias("lines")).select(
        F.array_join("lines", "\n").alias("whole"), F.array_join(F.slice("lines", 1, 37_500), "\n").alias("most"))
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "whole", "a"), "most", "b")
    near = [row[0] for row in table.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert all(0.5 < value < 0.95 for value in near)


def test_language_model_counts_exactly_and_prefers_known_text(spark):
    known = "the quick brown fox jumps over the lazy dog near the old river bank"
    texts = [known] * 30 + [" ".join(f"other{i * j % 97}" for j in range(30)) for i in range(1, 30)]
    train = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    asked = ["The quick brown fox jumps over the lazy dog", "dog lazy the over jumps fox brown quick the", "unseen", None, ""]
    rows = spark.createDataFrame([*enumerate(asked), (0, asked[0])], "doc_id long, text string")
    model = language_model.train(train)
    counts = Counter(word for text in texts for word in [*text.split(), None])
    total = sum(counts.values()) + len(counts) + 1
    got = language_model.score(rows, model).collect()
    assert len(got) == len(asked) + 1
    for row in got:
        words = [*re.findall(r"\S+", (asked[row.doc_id] or "").lower()), None]
        assert row.n_tokens == len(words) and row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words))
    score = {row.doc_id: row.score for row in got}
    assert score[0] > score[1] + 3
    assert language_model.score(rows, language_model.train(train.limit(0))).count() == len(asked) + 1


def test_language_model_looks_keys_of_all_blocks_up_together(monkeypatch):
    keys, probed = np.arange(1, 5, dtype=np.uint32), []
    bucket = pd.DataFrame({"words": [np.array([3, 8]).tobytes()], "counts": [np.array([5, 1]).tobytes()],
                           "pairs": [language_model.fill_filter(keys, keys, width=80).tobytes()]})
    asked = pd.DataFrame([(block, 0, kind, key.tobytes()) for block in range(40) for kind, key in (
        (language_model.PAIR, keys[block % 4:]), (language_model.WORD, np.array([block, 8])))], columns=["block", "bucket", "kind", "keys"])
    probe = language_model.probe_levels
    monkeypatch.setattr(language_model, "probe_levels", lambda filled, wanted: probed.append(len(wanted)) or probe(filled, wanted))
    found = {(r.block, r.kind): r.keys for r in language_model._look_up(asked, bucket).itertuples()}
    assert probed == [4] and len(found) == 80
    levels = np.array([1, 2, 3, 4], np.uint8)
    for block in range(40):
        assert found[block, language_model.PAIR] == levels[block % 4:].tobytes()
        assert found[block, language_model.WORD] == np.array([5 if block == 3 else block == 8, 1], np.int64).tobytes()


def test_frequent_pairs_are_looked_up_in_one_region_of_a_filter():
    random.seed(3)
    keys = np.unique(np.array([random.randrange(1 << 32) for _ in range(30_000)], np.uint32))
    filled = language_model.fill_filter(keys, np.full(len(keys), 500))
    assert (language_model.probe_levels(filled, keys) >= 16).all()
    bits = 8 * len(filled)
    places = np.stack([at for level in range(16) for at in language_model._places(keys, level, bits)])
    assert places.max() < bits and (places.max(axis=0) - places.min(axis=0)).max() < 2 * language_model.REGION_BITS
    absent = np.setdiff1d(np.arange(0, 1 << 32, 99_991, dtype=np.uint32), keys)
    assert (language_model.probe_levels(filled, absent) > 0).mean() < 1 / 300


@pytest.mark.parametrize("bucket_bytes", [4_000_000, 900])
def test_language_model_keeps_every_pair_whatever_the_size(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket_bytes)
    random.seed(6)
    texts = [" ".join(f"w{int(random.paretovariate(0.7)) % 300}" for _ in range(random.randrange(60))) for _ in range(150)]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    words, pairs = Counter(), Counter()
    for text in texts:
        tokens = [*text.split(), None]
        words.update(tokens)
        pairs.update(zip(tokens, tokens[1:]))
    total = words.total() + len(words) + 1

    def counted(n: int) -> float:
        """The middle of the whole numbers that share a level with ``n``."""
        level = next(level for level in range(99) if n < 1.5 ** (level + 1)) if n else 0
        return (math.ceil(1.5 ** level) + math.ceil(1.5 ** (level + 1)) - 1) / 2 if n else 0

    # Filters so wide that no probe is wrong by chance.
    for row in language_model.score(table, language_model.train(table, width=80)).collect():
        tokens = [*texts[row.doc_id].split(), None]
        alone = [(words[w] + 1) / total for w in tokens]
        score = math.log10(alone[0])
        for i in range(1, len(tokens)):
            seen = min(counted(pairs[tokens[i - 1], tokens[i]]), words[tokens[i]], words[tokens[i - 1]])
            score += math.log10((seen + language_model.PRIOR * alone[i]) / (words[tokens[i - 1]] + language_model.PRIOR))
        assert row.score == pytest.approx(score)
