"""URL filter: host and path rules, and a trained model where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.text import lower_ascii


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    prefix: str  # host, then path: "example.net/en/"


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its fields; NULL if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    found = F.lit(None).cast("struct<verdict:string,prefix:string>")
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        rule_host, slash, rest = rule.prefix.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest))
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.prefix).alias("prefix"))
                       ).otherwise(found)
    return found


def _grams(text: Column, mark: str, sizes: Sequence[int]) -> Column:
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    return F.concat(*[
        F.when(F.length(marked) >= n,
               F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1))),
                           lambda i, n=n: F.concat(F.lit(mark), F.substring(marked, i, F.lit(n)))))
        .otherwise(F.array().cast("array<string>")) for n in sizes])


def _features(urls: DataFrame, url_col: str, buckets: int) -> DataFrame:
    # Digits stand for page numbers and the like, so all count as one.
    host, path = (F.regexp_replace(part(F.col(url_col)), "[0-9]+", "0") for part in (url_host, url_path))
    grams = F.array_distinct(F.concat(_grams(host, "h", (3, 4, 5)), _grams(path, "p", (3, 4))))
    return HashingTF(numFeatures=buckets, binary=True, inputCol="__grams", outputCol="__features").transform(
        urls.withColumn("__grams", grams))


def train_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "unwanted", buckets: int = 1 << 18,
                    max_rows: int = 20_000) -> LogisticRegressionModel:
    """Logistic regression on hashed character n-grams of host and path.

    ``labelled`` is a small table of URLs with 1 for unwanted and 0 for others.
    At most ``max_rows`` of its rows are fitted, in the order of a URL hash;
    rows with a NULL URL or label are left out. Classes weigh alike.
    """
    rows = (labelled.select(F.col(url_col).alias("url"), F.col(label_col).cast("double").alias("label"))
            .na.drop().orderBy(F.xxhash64("url"), "url", "label").limit(max_rows)).cache()
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        rows.unpersist()
        raise ValueError("the labelled URLs must hold both wanted and unwanted ones")
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    # Standardised features would give n-grams met once or twice the largest weights.
    model = LogisticRegression(featuresCol="__features", labelCol="label", weightCol="weight", regParam=0.0002, standardization=False,
                               maxIter=50).fit(_features(weighted, "url", buckets))
    rows.unpersist()
    return model


def filter_urls(pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[Rule] = (), id_col: str = "page_id",
                url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """One row per page: id, host, path, the rule used, the model's probability and the verdict.

    A URL that is NULL or has no ``://`` has an empty host and path; no rule
    fits it and the model judges the empty text. Repeated rows are kept.
    """
    urls = pages.select(id_col, F.col(url_col).alias("__url"))
    scored = model.setProbabilityCol("__p").transform(_features(urls, "__url", model.numFeatures))
    parts = scored.select(id_col, url_host(F.col("__url")).alias("host"), url_path(F.col("__url")).alias("path"),
                          vector_to_array("__p")[1].alias("p_unwanted"))
    ruled = parts.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.select(
        id_col, "host", "path", F.col("__rule.prefix").alias("rule"),
        F.coalesce("__rule.verdict", F.when(F.col("p_unwanted") >= threshold, "block").otherwise("allow"))
        .alias("verdict"), "p_unwanted")
