"""Training-data jobs that look at a corpus as a whole. Texts, URLs and keys are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm import jobs, quality, secrets, similar_sets, url_filter
from pricelens.llm.components import components
from pricelens.llm.examples import ORDINARY_WORDS, UNWANTED_WORDS, secret_examples, url_examples


def _groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Plain comparison of all texts with each other."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4) if words else 0)}
    label = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_similar_documents_equal_a_plain_comparison(spark):
    random.seed(3)
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "two words"), (3, "Two  words")]
    for _ in range(60):
        base = [f"w{random.randrange(500)}" for _ in range(random.choice([3, 6, 9, 14, 30, 80, 200]))]
        for _ in range(random.randrange(1, 6)):
            changed = [word if random.random() > 0.02 else "new" for word in base][:len(base) - random.randrange(3)]
            rows.append((len(rows), " ".join(changed)))
    documents = spark.createDataFrame(rows + [(None, "two words")], "doc_id long, text string")
    expected = _groups(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(documents).collect()}
    assert got == expected
    kept = {r.doc_id for r in similar_sets.keep_one_of_each(documents).collect()}
    assert kept == {key for key, (_, first) in expected.items() if key == first} | {None}
    assert similar_sets.similar_documents(documents.limit(0)).count() == 0


def test_copies_keep_their_links_whatever_the_order_of_rows(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(9, " ".join(words)), (5, " ".join(words)), (7, " ".join(words)), (3, " ".join(words[:58])), (8, "another text of a few words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in similar_sets.similar_documents(documents).collect()} == {3: 3, 5: 3, 7: 3, 8: 8, 9: 3}
    assert {r.doc_id for r in similar_sets.keep_one_of_each(documents).collect()} == {3, 8}


def test_copies_with_different_edits_are_not_compared_with_each_other(spark):
    generator = random.Random(3)
    original, sets = set(range(300)), [(0, list(range(300)))]
    for i in range(1, 41):
        sets.append((i, sorted(original - set(generator.sample(range(300), 40)) | set(range(1000 * i, 1000 * i + 40)))))
    sets.append((41, sets[40][1][:-5] + [99_999]))  # similar to 40, but not to the original
    stars = spark.createDataFrame([(0, i) for i in range(1, 42)], "a long, b long")
    found = spark.createDataFrame([], "node long, component long")
    pairs = similar_sets._across(stars, found, spark.createDataFrame(sets, "id long, shingles array<long>"))
    assert [tuple(pair) for pair in pairs.collect()] == [(40, 41)]


def test_similar_documents_with_hashed_ids(spark):
    words = [f"w{i}" for i in range(60)]
    first, large = 2 ** 60 + 1, 2 ** 62 + 7
    texts = {first: words, first + 2: words[:58], large: [*words[:57], "end"], large + 1: ["alone"] * 9, -5: words[2:]}
    documents = spark.createDataFrame([(i, " ".join(text), "x") for i, text in texts.items()], "doc_id long, text string, other string")
    got = {r.doc_id: r.component_id for r in similar_sets.similar_documents(documents).collect()}
    assert got == {first: -5, first + 2: -5, large: -5, large + 1: large + 1, -5: -5}
    assert {r.doc_id for r in similar_sets.keep_one_of_each(documents).collect()} == {-5, large + 1}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 80)], "a long, b long"))
    assert {(r.node, r.component) for r in components(chain).collect()} == {(i, 1) for i in range(1, 61)} | {(90, 80), (80, 80)}


def test_quality_on_documents_that_training_has_not_seen(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    judged = quality.judge(documents, quality.train(documents, labels.filter(~held)))
    seen = judged.select("doc_id", "accepted").join(labels.filter(held).select("doc_id", F.col("quality").alias("good")), "doc_id").collect()
    assert sum(r.accepted == bool(r.good) for r in seen) > 0.95 * len(seen)
    odd = spark.createDataFrame([(1, None, None, None, 0), (1, None, None, None, 0)], documents.schema)
    assert quality.judge(odd, quality.train(documents, labels)).filter("quality BETWEEN 0 AND 1").count() == 2


def test_url_rules_and_model(spark):
    urls = ["http://a.example.net/en/1", "http://example.net/de/", "https://X.example.ORG/fr/2?q", "http://casino-slots.example.com/en/5",
            "http://city-museum.example.com/en/5", "no address", None]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    model = url_filter.train_url_model(url_examples(pages.union(spark.range(100, 400).select(
        "id", F.concat(F.lit("http://site"), "id", F.lit(".example.com/en/"), "id")))))
    got = {r.page_id: r for r in url_filter.filter_urls(pages, model, jobs.URL_RULES).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(3)] == [("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow")]
    assert [got[i].verdict for i in (3, 4)] == ["block", "allow"] and got[3].rule is None
    assert all(got[i].host == got[i].path == "" for i in (5, 6))


def test_url_model_on_hosts_that_training_has_not_seen(spark):
    words = ["forest", "castle", "teacher", "village", "piano", "theatre", "bakery", "climate", "physics", "doctor", "bridge", "poetry", "farm", "nurse"]
    assert not set(words) & set(ORDINARY_WORDS)
    wanted = [url for i, a in enumerate(words) for b in words if a != b for url in (
        f"https://{a}-{b}.example.org/en/{i}", f"http://www.{a}{b}{i}.example.com/{b}/", f"https://{a}.example.net/{b}-{i}.html")]
    unwanted = [url for i, a in enumerate(UNWANTED_WORDS) for b in words for url in (
        f"https://{b}-{a}.example.org/en/{i}", f"http://www.{a}{b}{i}.example.com/{b}/", f"https://{a}.example.net/{b}-{i}.html")]
    rows = spark.createDataFrame([*enumerate(wanted + unwanted)], "page_id long, url string")
    model = url_filter.train_url_model(url_examples(rows.limit(0)))
    blocked = {r.page_id for r in url_filter.filter_urls(rows, model).filter("verdict = 'block'").collect()}
    passed = sum(i not in blocked for i in range(len(wanted)))
    caught = len(blocked) - (len(wanted) - passed)
    assert passed > 0.8 * len(wanted) and caught > 0.8 * len(unwanted)


def test_secrets_are_told_from_other_values_and_redacted(spark):
    digest = "3f7a" * 5 + "0b1c9d8e7f6a5b4c3d2e"  # made up, like all keys here
    texts = [f'Set token = "{digest}" and again {digest}.', f"The file has sha1 {digest[::-1]} today.", "See IMG_20200101120000.jpeg for it.", None, ""]
    documents = spark.createDataFrame([(i, text, "src") for i, text in enumerate(texts)] + [(0, texts[0], "src")], "doc_id long, text string, source string")
    some = spark.range(400).select("id", F.concat(F.lit("some words of text number "), "id").alias("text"), F.lit("src").alias("source"))
    model = secrets.train_secret_filter(secret_examples(some, id_col="id"))
    assert [(r.doc_id, r.secret, r.start) for r in secrets.find_secrets(documents, model).collect()] == [(0, digest, 13)]
    clean = [(r.doc_id, r.text) for r in secrets.redact_secrets(documents, model).collect()]
    assert len(clean) == 6 and clean.count((0, 'Set token = "[secret]" and again [secret].')) == 2
    assert {i: t for i, t in clean if i} == {i: t for i, t in enumerate(texts) if i}


@pytest.fixture(scope="module")
def secret_filter(spark):
    some = spark.range(400).select("id", F.concat(F.lit("some words of text number "), "id").alias("text"), F.lit("src").alias("source"))
    return secrets.train_secret_filter(secret_examples(some, id_col="id"))


def test_unquoted_and_short_secrets_are_found(spark, secret_filter):
    digest = "9b1c" * 5 + "7d2e9f8a6b5c4d3e2f1a"  # made up, like all keys and passwords here
    texts = [f"Run it with password={digest} today.", f"export API_KEY={digest}", f"https://a.example/list?access_token={digest}&page=2",
             "Then log in with password=xK4pQz9w and go on.", 'Set password = "RkWqTzPbXv" there. RkWqTzPbXvs stay.', "Your password: required for the visit."]
    documents = spark.createDataFrame([(i, text, "src") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    found = {(r.doc_id, r.secret, r.start) for r in secrets.find_secrets(documents, secret_filter).collect()}
    assert found == {(i, value, texts[i].index(value)) for i, value in enumerate([digest] * 3 + ["xK4pQz9w", "RkWqTzPbXv"])}
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(documents, secret_filter).collect()}
    assert clean[2] == "https://a.example/list?access_token=[secret]&page=2" and clean[5] == texts[5]
    assert clean[4] == 'Set password = "[secret]" there. RkWqTzPbXvs stay.'


def test_a_secret_is_found_at_any_of_its_places(spark, secret_filter):
    digest = "5e8d" * 5 + "1a2f3c4b5d6e7f8a9b0c"  # made up
    text = f'The change is commit {digest} of the main branch, made in spring. Later on it says token = "{digest}" in a file.'
    documents = spark.createDataFrame([(1, text, "src"), (2, text[:90], "src")], "doc_id long, text string, source string")
    assert [(r.doc_id, r.secret, r.start) for r in secrets.find_secrets(documents, secret_filter).collect()] == [(1, digest, 21)]
    assert {r.doc_id: r.text for r in secrets.redact_secrets(documents, secret_filter).collect()} == {
        1: text.replace(digest, "[secret]"), 2: text[:90]}


def test_values_that_only_look_like_secrets_stay(spark, secret_filter):
    key = "ghp_" + "a7Xk2Qz9Lm" * 3 + "b4Wd8R"  # made up, like the passwords here
    harmless = ["Set tokens: 128000 per document", "call(model, max_tokens=4096, n=2)", "token = tokenizer.next_token()", "secret = vault.fetch(name)",
                "The password: forgotten by everyone.", 'password = form["password"]', "total_tokens: 88120", "Write https://user:password@host.example for it."]
    secret = [f"export GITHUB={key}", f"My key {key} is here", f"{key}", "postgres://shop:kX93vbQ2@db.example:5432/orders", "password=hV7qLw2x;"]
    values = [key, key, key, "kX93vbQ2", "hV7qLw2x"]
    texts = harmless + secret
    rows = [(i, text, "src", None) for i, text in enumerate(texts)] + [(None, secret[4], None, None), (99, " ".join(secret * 300), "src", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, __id string")
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(documents, secret_filter).collect()}
    assert [clean[i] for i in range(len(harmless))] == harmless
    expected = [text.replace(value, "[secret]") for text, value in zip(secret, values)]
    assert [clean[len(harmless) + i] for i in range(len(secret))] == expected
    assert clean[None] == expected[4] and clean[99] == " ".join(expected * 300)


def test_pipeline_keeps_columns_until_the_last_stage(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{data}/documents.parquet")
    result = pipeline.run(spark, data)
    assert result.columns == [*documents.columns, "token_ids"]
    assert 0 < result.count() < documents.count()
