"""Secrets in texts: candidates by their form, false ones removed by a random forest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.text import unused_name

NAMES = r"(?:token|secret|passw(?:or)?d|passphrase|pwd|api.?key|access.?key|private.?key|credential)"
ASSIGNS = r"[\"'`]?\s{0,3}[:=]\s{0,3}[\"'`]?"
# Each pattern has two groups: what leads to the value, and the value.
PATTERNS = (
    # Runs of 16 or more key characters that hold both a digit and a letter. An equals sign assigns before them and pads after them.
    r"()((?<![\w+/.@-])(?=[A-Za-z+/_.-]*[0-9])(?=[0-9+/_.-]*[A-Za-z])(?>[\w+/.-]{15,}[\w+/-])(?>(?:={1,2}(?![\w+/=.-]))?)(?!@))",
    # Values of any form, from 4 characters, that are assigned to a name with a secret word in it.
    r"((?i:" + NAMES + r")\w{0,20}+" + ASSIGNS + r")([^\s\"'`<>,;&(){}\[\]]{3,}[^\s\"'`<>,;&(){}\[\].:])",
    # Passwords in addresses, between the user's name and the host.
    r"(://[^\s:/@\"'<>]{0,64}:)([^\s/@\"'<>]{3,200})(?=@)",
)
AROUND = 40  # characters before and after a candidate that are looked at
NEAR_WORDS = r"(?i)(" + NAMES + r"|auth|bearer)"
CODE_PATH = r"(?i)(git|code|config|env|paste|gist|repo)"
# What the keys of well-known services begin with.
KEY_STARTS = r"^(gh[opsur]_|github_pat_|glpat-|AKIA|ASIA|AIza|sk-|[prs]k_(live|test)_|xox[abeprs]-|npm_|pypi-|hf_|SG\.|eyJ)"
# Names that hold a number of things, not one of them.
COUNTS = r"(?i)(tokens|secrets|passwords|keys|credentials|(max|min|num|n|total|avg)_\w+|_(count|length|len|size|limit|id|index|type|ttl))" + ASSIGNS + "$"
CODE = r"^[$@%]?[A-Za-z_]+([.:]+[A-Za-z_]+)+$|^[a-z]+(_[a-z]+)+$"
# Words that file names, addresses, code and placeholders are made of.
DICTIONARY = (
    "account", "archive", "backup", "build", "change", "client", "commit", "config", "context", "credential", "current", "data", "default",
    "document", "download", "element", "environ", "example", "false", "field", "file", "form", "getenv", "header", "here", "html", "http",
    "image", "index", "input", "item", "jpeg", "json", "length", "lexer", "list", "mail", "missing", "name", "next", "node", "none", "null",
    "number", "object", "option", "page", "param", "parser", "passwd", "password", "photo", "placeholder", "read", "release", "report",
    "request", "required", "response", "result", "sample", "secret", "self", "server", "session", "setting", "state", "string", "test",
    "this", "token", "true", "type", "undefined", "unknown", "upload", "user", "value", "version", "video", "your")
FEATURES = ("length", "changes", "covered", "assigned", "near", "login", "quoted", "code_path", "digits", "marks", "known_start", "count", "code",
            "called")
REDACTED = "[secret]"


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.length(text)


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """``findings`` (candidate, before, after, path) with the forest's features."""
    candidate, before = F.col("candidate"), F.coalesce("before", F.lit(""))
    known = "(?i)(" + "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) + ")"
    values = {
        "length": F.least(F.length(candidate), F.lit(200)),
        "changes": _share(candidate, r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "covered": 1 - F.length(F.regexp_replace(candidate, known, "")) / F.length(candidate),
        "assigned": before.rlike(r"[:=]\s*[\"'`]?$"),
        "near": before.rlike(NEAR_WORDS),
        "login": before.rlike(r"://[^\s:/@]*:$"),
        "quoted": before.rlike(r"[\"'`]$"),
        "code_path": F.coalesce(F.col("path"), F.lit("")).rlike(CODE_PATH),
        "digits": _share(candidate, "[0-9]"),
        "marks": _share(candidate, "[+/=_.-]"),
        "known_start": candidate.rlike(KEY_STARTS),
        "count": before.rlike(COUNTS),
        "code": candidate.rlike(CODE),
        "called": F.coalesce("after", F.lit("")).rlike(r"^[(\[]"),
    }
    rows = findings.select("*", *[values[name].cast("double").alias(f"__{name}") for name in FEATURES])
    return VectorAssembler(inputCols=[f"__{name}" for name in FEATURES], outputCol="__features").transform(rows)


def train_secret_filter(findings: DataFrame, max_rows: int = 20_000,
                        dictionary: Sequence[str] = DICTIONARY) -> RandomForestClassificationModel:
    """A random forest from labelled findings: candidate, the text before and after it, path and secret (1 or 0).

    At most ``max_rows`` findings are fitted, in the order of a hash; those with
    a NULL candidate or label are left out.
    """
    rows = findings.select("candidate", "before", "after", "path", F.col("secret").cast("double").alias("label")).dropna(
        subset=["candidate", "label"]).orderBy(F.xxhash64("candidate", "before"), "label").limit(max_rows)
    return RandomForestClassifier(featuresCol="__features", labelCol="label", numTrees=40, maxDepth=8, seed=7).fit(
        _with_features(rows, dictionary))


def candidates(text: Column) -> Column:
    """The distinct values in a text that could be secrets by their form or by what they are assigned to."""
    text = F.coalesce(text, F.lit(""))
    return F.array_distinct(F.concat(*[F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) for pattern in PATTERNS]))


def may_hold_secrets(text: Column) -> Column:
    return F.coalesce(text.rlike("|".join(PATTERNS)), F.lit(False))


def _found(text: Column, pattern: str) -> Column:
    """Every place of a pattern: the candidate, the text ``before`` and ``after`` it, and ``skipped``, the characters since the last one."""
    leads, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (1, 2))
    between = F.split(text, pattern, -1)
    places = F.arrays_zip(leads.alias("lead"), values.alias("candidate"), F.slice(between, F.lit(1), F.size(between) - 1).alias("gap"),
                          F.slice(between, F.lit(2), F.size(between) - 1).alias("next"),
                          F.concat(F.array(F.lit("")), values).alias("last"))
    return F.transform(F.filter(places, lambda p: p["candidate"].isNotNull()), lambda p: F.struct(
        p["candidate"].alias("candidate"), F.right(F.concat(p["last"], p["gap"], p["lead"]), F.lit(AROUND)).alias("before"),
        F.left(p["next"], F.lit(AROUND)).alias("after"), F.length(F.concat(p["last"], p["gap"], p["lead"])).alias("skipped")))


def _literal(value: Column) -> Column:
    """A pattern that matches just ``value``."""
    return F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _places(value: Column) -> Column:
    """A pattern for the places of a value; a short one can also be a part of other words, which don't count."""
    return F.when(F.length(value) >= 16, _literal(value)).otherwise(F.concat(F.lit(r"(?<!\w)"), _literal(value), F.lit(r"(?!\w)")))


def find_secrets(documents: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", least: float = 0.5, dictionary: Sequence[str] = DICTIONARY) -> DataFrame:
    """Each distinct secret of each text: the id, ``text_hash``, ``secret``, ``start`` (its first place, from 0) and ``chance``.

    A value is judged at each of its places by the words around it there, and counts by the place that speaks most for a secret.
    NULL and empty texts hold none; a text that comes twice under one id is
    listed once; NULL ids are kept.
    """
    text = F.col("text")
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"),
                            F.col(path_col).cast("string").alias("path")).filter(may_hold_secrets(text))
    kinds = rows.select("id", "text_hash", "path", F.posexplode(F.array(*[_found(text, pattern) for pattern in PATTERNS])).alias("kind", "found"))
    places = kinds.select("id", "text_hash", "path", "kind", F.posexplode("found").alias("place", "f")).select(
        "id", "text_hash", "path", "kind", "place", "f.*")
    judged = model.setFeaturesCol("__features").setProbabilityCol("__chance").transform(_with_features(places, dictionary))
    # Repeated texts give the same places.
    once = judged.groupBy("id", "text_hash", "kind", "place").agg(
        F.first("candidate").alias("candidate"), F.first("skipped").alias("skipped"), F.max(vector_to_array("__chance")[1]).alias("chance"))
    until = Window.partitionBy("id", "text_hash", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return once.withColumn("start", F.sum("skipped").over(until).cast("int")).groupBy("id", "text_hash", "candidate").agg(
        F.min("start").alias("start"), F.max("chance").alias("chance")).filter(F.col("chance") >= least).select(
        F.col("id").alias(id_col), "text_hash", F.col("candidate").alias("secret"), "start", "chance")


def redact_secrets(documents: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text",
                   path_col: str = "source", **options) -> DataFrame:
    """``documents`` with every occurrence of their secrets replaced by ``[secret]``; the rest stays as it is.

    Repeated rows are all kept and cleaned; NULL and empty texts stay as they
    are; other columns may have any name.
    """
    key, digest, found = (unused_name(documents, name) for name in ("__id", "__hash", "__secrets"))
    some = may_hold_secrets(documents[f"`{text_col}`"])
    suspect = documents.filter(some)
    secrets = find_secrets(suspect, model, id_col, text_col, path_col, **options).groupBy(
        F.col(id_col).alias(key), F.col("text_hash").alias(digest)).agg(
        F.array_join(F.transform(F.sort_array(F.collect_set("secret"), asc=False), _places), "|").alias(found))
    joined = suspect.join(secrets, suspect[f"`{id_col}`"].eqNullSafe(F.col(key)) & (F.xxhash64(suspect[f"`{text_col}`"]) == F.col(digest)), "left")
    text = suspect[f"`{text_col}`"]
    clean = F.when(F.col(found).isNull(), text).otherwise(F.regexp_replace(text, F.col(found), F.lit(REDACTED)))
    return documents.filter(~some).unionByName(joined.select(
        *[clean.alias(c) if c == text_col else suspect[f"`{c}`"] for c in documents.columns]))
