"""Jobs over stored tables: each reads ``documents`` or ``pages`` under a folder and returns one row per text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import (
    alignment, bpe, contamination, language_model, quality, records, secrets, sharding, similar_sets, url_filter, whitening,
)
from pricelens.llm.examples import secret_examples, url_examples
from pricelens.llm.extraction import extract_main_text
from pricelens.session import new_location

URL_RULES = (url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"),
             url_filter.Rule("block", "example.com/de/"), url_filter.Rule("allow", "org/fr/"))
END_OF_DOCUMENT = 2
HELD_OUT = 2


def _read(spark: SparkSession, data: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Address of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.path.join(folder or os.environ['TOKENIZER_DIR'], name))}"


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def main_texts(spark: SparkSession, data: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(_read(spark, data, "pages"))


def test_passages(spark: SparkSession, data: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = contamination.find_contamination(_read(spark, data, "documents"), _read(spark, data, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def byte_tokens(spark: SparkSession, data: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the bytes decoded from them."""
    vocabulary = bpe.read_vocabulary(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    encoded = bpe.encode_documents(_read(spark, data, "documents"), vocabulary, keep=["doc_id"])
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(7)) == HELD_OUT


def text_scores(spark: SparkSession, data: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of six sevenths of them."""
    documents = _read(spark, data, "documents")
    model = language_model.train(documents.filter(~F.coalesce(_held_out(F.col("doc_id")), F.lit(False))))
    return language_model.score(documents, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similar_groups(spark: SparkSession, data: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return similar_sets.similar_documents(_read(spark, data, "documents"))


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Quality of every document by its text and its site."""
    documents = _read(spark, data, "documents")
    model = quality.train(documents, _read(spark, data, "labels"))
    return quality.judge(documents, model).select("doc_id", "text_quality", "site_quality", "quality", "accepted")


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Whether each page's URL is let through, by rule or by the trained model."""
    pages = _read(spark, data, "pages")
    return url_filter.filter_urls(pages, url_filter.train_url_model(url_examples(pages)), URL_RULES)


def found_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Digests and places of the secrets in all documents."""
    documents = _read(spark, data, "documents")
    model = secrets.train_secret_filter(secret_examples(documents))
    return secrets.find_secrets(documents, model).select(
        "doc_id", "start", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "chance")


def token_records(spark: SparkSession, data: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as binary token records, and read back where each begins."""
    definition = "\n".join(row[0] for row in spark.read.text(tokenizer_file("word_bpe_49k.json", tokenizers)).collect())
    place = new_location(spark, "token-records")
    records.write_token_records(_read(spark, data, "documents"), definition, place, END_OF_DOCUMENT)
    # Checksums are taken before the join, which then moves no token ids.
    read = records.read_token_records(spark, place).select(
        "file", "doc_id", "first_token", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
    return read.join(records.file_starts(spark, place), "file").select(
        "doc_id", (F.col("file_start") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")


def whitened_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Every stored embedding on its components of most variance, one row each."""
    embeddings = _read(spark, data, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(embeddings)
    white = whitening.whiten(embeddings, model, keep=["vec_id"]).select(
        "vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(share) for share in (model.explained if model else [])]).cast("array<double>")
    return white.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.points if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def document_shards(spark: SparkSession, data: str, shards: int = 16) -> DataFrame:
    """A shard for every document, so that all shards have about the same number of bytes."""
    documents = _read(spark, data, "documents").select("doc_id", "text")
    checked = documents.withColumn("text_crc32", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    return sharding.assign_shards(checked, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document, and how usual the token pairs are that this links."""
    ranks = tokenizer_bytes("byte_bpe_50k.tiktoken", tokenizers).decode()
    aligned = alignment.align_tokens(_read(spark, data, "documents"), ranks, tokenizer_bytes("piece_bpe_32k.model", tokenizers),
                                     keep=["doc_id"], digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
