"""Quality classifier that weighs a document's own text with what its site is like.

A logistic regression on the shape of the text gives each document's evidence.
Sites and their sections get posterior rates of good documents: the evidence of
their documents, shrunk towards the rate of the site above them (towards that
of all documents for sites). How strongly follows from how much sites differ.
A document is judged by its own evidence plus the log odds of its section, from
which its own part is taken out. A section of one document says nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import stored
from pricelens.llm.text import WHITE

FEATURES = ("capitals", "symbols", "variety", "word_length", "stops", "size")


@dataclass
class QualityModel:
    """Weights of the text's features, rates of sections and the share of good documents."""

    intercept: float
    weights: dict[str, float]
    sections: DataFrame
    rate: float
    strength: float
    host_col: str
    path_col: str


def _features(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    words, length = F.split(text, WHITE), F.greatest(F.length(text), F.lit(1))
    number = F.size(words)
    return {
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / length,
        "symbols": F.least(F.regexp_count(text, F.lit(r"[|#$%&*!<>{}=~^\\]")) / number, F.lit(2.0)),
        # Distinct words on a scale that doesn't depend on the number of words.
        "variety": F.log1p(F.size(F.array_distinct(words))) / F.log1p(number),
        "word_length": F.least(length / number, F.lit(20.0)),
        "stops": F.regexp_count(text, F.lit(r"[.,;:?]")) / number,
        "size": F.log1p(number),
    }


def _evidence(intercept: float, weights: dict[str, float], features: dict[str, Column]) -> Column:
    total = F.lit(intercept)
    for name, weight in weights.items():
        total = total + F.lit(weight) * features[name]
    return total


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          host_col: str = "source", path_col: str = "lang", max_rows: int = 50_000) -> QualityModel:
    """Fit the text's weights on labelled documents and the rates of all sites and sections.

    At most ``max_rows`` labelled documents are fitted, in the order of a hash;
    rows with a NULL id or label are left out. All documents count for the rates.
    """
    shapes = stored(documents.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"),
        *[value.cast("double").alias(name) for name, value in _features(F.col(text_col)).items()]), "text-shapes")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).na.drop()
    fitted = shapes.join(known, "id").orderBy(F.xxhash64("id"), "label", *FEATURES).limit(max_rows)
    found = {row["label"] for row in fitted.select("label").distinct().limit(3).collect()}
    if found != {0.0, 1.0}:
        raise ValueError("the labelled documents must hold both good (1) and bad (0) ones")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(fitted)
    model = LogisticRegression(labelCol="label", regParam=0.0005, maxIter=100).fit(rows)
    weights = dict(zip(FEATURES, map(float, model.coefficients)))

    chance = _chance(_evidence(model.intercept, weights, {name: F.col(name) for name in FEATURES}))
    sections = stored(shapes.groupBy("host", "path").agg(F.sum(chance).alias("good"), F.count("*").alias("n")), "sections")
    hosts = sections.groupBy(F.col("host").alias("site")).agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    all_of = hosts.agg(F.sum("host_good").alias("good"), F.sum("host_n").alias("n"), F.count("*").alias("hosts"),
                       F.sum(F.pow("host_good", 2) / F.col("host_n")).alias("squares"),
                       F.sum(F.pow("host_n", 2)).alias("n2")).first()
    rate = min(max(all_of["good"] / all_of["n"], 1e-6), 1 - 1e-6)
    # Method of moments: how much the sites' rates vary beyond what their sizes explain.
    between = (all_of["squares"] - all_of["n"] * rate ** 2 - (all_of["hosts"] - 1) * rate * (1 - rate)) / max(
        all_of["n"] - all_of["n2"] / all_of["n"], 1.0)
    strength = min(max(rate * (1 - rate) / between - 1, 1.0), 1e6) if between > 0 else 1e6
    host_rate = (F.col("host_good") + strength * rate) / (F.col("host_n") + strength)
    rates = stored(sections.join(hosts, F.col("host").eqNullSafe(F.col("site"))).select(
        "host", "path", "good", "n", host_rate.alias("host_rate")), "site-rates")
    return QualityModel(float(model.intercept), weights, rates, rate, strength, host_col, path_col)


def judge(documents: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``documents`` with ``text_quality``, ``site_quality`` and ``quality`` (0 to 1), and ``accepted``.

    A NULL or empty text is judged as an empty one; a document of an unknown or
    NULL site by its text alone or by the rate of such documents. Columns of
    these names are replaced; repeated rows each keep their row.
    """
    columns = [c for c in documents.columns if c not in ("text_quality", "site_quality", "quality", "accepted")]
    own = documents.select(*[documents[f"`{c}`"] for c in columns], _evidence(
        model.intercept, model.weights, _features(documents[f"`{text_col}`"])).alias("__evidence"))
    sites = model.sections.select(*[F.col(c).alias(f"__{c}") for c in model.sections.columns])
    joined = own.join(sites, own[model.host_col].eqNullSafe(F.col("__host")) & own[model.path_col].eqNullSafe(F.col("__path")), "left")
    chance = _chance(F.col("__evidence"))
    others = F.greatest(F.col("__good") - chance, F.lit(0.0)) + F.lit(model.strength) * F.col("__host_rate")
    site = F.coalesce(others / (F.col("__n") - 1 + F.lit(model.strength)), F.lit(model.rate))
    site = F.least(F.greatest(site, F.lit(1e-6)), F.lit(1 - 1e-6))
    whole = _chance(F.col("__evidence") + _logit(site) - F.lit(math.log(model.rate / (1 - model.rate))))
    return joined.select(*[own[f"`{c}`"] for c in columns], chance.alias("text_quality"), site.alias("site_quality"),
                         whole.alias("quality"), (whole >= least).alias("accepted"))
