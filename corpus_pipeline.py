"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before kept and returns a table of
the same columns; the last adds ``token_ids``. ``run`` writes each stage's
result to the shared folder and reads it back, so that a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm import bpe, contamination, quality, secrets, similar_sets
from pricelens.llm.components import stored
from pricelens.llm.examples import secret_examples
from pricelens.llm.jobs import tokenizer_file


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge(docs, model).filter("accepted").select(*[f"`{c}`" for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word shingles."""
    return similar_sets.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a notable part is benchmark text."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    return secrets.redact_secrets(docs, secrets.train_secret_filter(secret_examples(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ids, as little-endian unsigned 32-bit integers."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_each),
    ("benchmark text", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
