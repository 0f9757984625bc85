"""Data-quality checks and audits.

Row-level checks are fused into one aggregate per table so a suite costs a
single scan (plus one grouped count for uniqueness); only the handful of
resulting counts are turned into report rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.parsing import nan_to_null
from pricelens.functions.text import contains_any, unicode_trim

CHECK_RESULT = "check string, column_name string, evaluated bigint, failed bigint, failed_values bigint, success boolean"


@dataclass(frozen=True)
class Check:
    """One expectation: kind is exists, not_null, between, in_set, length or unique."""

    kind: str
    column: str
    low: float | None = None
    high: float | None = None
    values: tuple = ()
    severity: str = "error"

    @property
    def name(self) -> str:
        return {
            "exists": "expect_column_to_exist",
            "not_null": "expect_column_values_to_not_be_null",
            "between": "expect_column_values_to_be_between",
            "in_set": "expect_column_values_to_be_in_set",
            "length": "expect_column_value_lengths_to_be_between",
            "unique": "expect_column_values_to_be_unique",
        }[self.kind]


def _null_safe(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    c = F.col(column)
    return nan_to_null(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else c


def run_suite(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` in order and append an overall 'suite' row.

    evaluated: rows for existence (1) and not-null checks, else non-null
    values; failed: the missing column, NULL rows, values outside the rule, or
    rows whose value repeats (with failed_values the repeated values).
    """
    spark = df.sparkSession
    present = set(df.columns)
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, ch in enumerate(checks):
        if ch.kind == "exists" or ch.column not in present:
            continue
        c = _null_safe(df, ch.column)
        if ch.kind == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
        elif ch.kind in ("between", "in_set", "length", "unique"):
            aggs.append(F.count(c).alias(f"e{i}"))
            if ch.kind == "between":
                aggs.append(F.count_if(~c.between(ch.low, ch.high)).alias(f"f{i}"))
            elif ch.kind == "in_set":
                aggs.append(F.count_if(~c.isin(*ch.values)).alias(f"f{i}"))
            elif ch.kind == "length":
                aggs.append(F.count_if(~F.length(c).between(ch.low, ch.high)).alias(f"f{i}"))
    counts = df.agg(*aggs).first().asDict()
    rows = []
    for i, ch in enumerate(checks):
        failed_values = None
        if ch.kind == "exists":
            evaluated, failed = 1, 0 if ch.column in present else 1
        elif ch.column not in present:
            evaluated, failed = 0, 1
        elif ch.kind == "not_null":
            evaluated, failed = counts["__rows"], counts[f"f{i}"]
        elif ch.kind == "unique":
            evaluated = counts[f"e{i}"]
            dup = (df.select(_null_safe(df, ch.column).alias("v")).filter(F.col("v").isNotNull())
                   .groupBy("v").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("values"))
                   .first())
            failed, failed_values = dup["rows"], dup["values"]
        else:
            evaluated, failed = counts[f"e{i}"], counts[f"f{i}"]
        rows.append((ch.name, ch.column, int(evaluated), int(failed),
                     None if failed_values is None else int(failed_values), failed == 0))
    passed = sum(1 for r in rows if r[5])
    rows.append(("suite", None, len(checks), len(checks) - passed, None, passed == len(checks)))
    return spark.createDataFrame(rows, CHECK_RESULT)


def price_suite_checks(platforms=("globalmart", "souk")) -> list[Check]:
    cols = ("product_id", "price", "timestamp", "platform", "product_name")
    return ([Check("exists", c) for c in cols]
            + [Check("not_null", c) for c in ("product_id", "price", "timestamp")]
            + [Check("between", "price", 0, 100000), Check("in_set", "platform", values=platforms),
               Check("unique", "product_id")])


def metadata_suite_checks(platforms=("globalmart", "souk")) -> list[Check]:
    cols = ("product_id", "product_name", "category", "platform", "rating", "reviews_count")
    return ([Check("exists", c) for c in cols]
            + [Check("not_null", c) for c in ("product_id", "product_name", "category")]
            + [Check("between", "rating", 0, 5), Check("between", "reviews_count", 0, 1000000),
               Check("in_set", "platform", values=platforms), Check("length", "product_name", 3, 500)])


def price_suite_view(staged: DataFrame) -> DataFrame:
    """Staged rows under the names the price suite expects."""
    return staged.select("product_id", "price", F.col("scraped_at").alias("timestamp"),
                         F.substring_index("source", ".", 1).alias("platform"),
                         F.col("name").alias("product_name"))


MODEL_TESTS_RESULT = "model string, column_name string, test string, severity string, failures bigint, status string"


def model_tests(staged: DataFrame, cleaned: DataFrame, summary: DataFrame, features: DataFrame,
                comparison: DataFrame) -> DataFrame:
    """The eleven schema tests; a warn-severity failure reports 'warn'.

    The cleaned table is cached for the duration, so the derived tables
    built from it are not recomputed from the raw rows; checks on one table
    share a single aggregate.
    """
    spark = staged.sparkSession
    def nulls(c):
        return F.count_if(F.col(c).isNull())

    def repeated_values(df, col):
        return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).count())

    cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        st = staged.agg(nulls("product_id").alias("a"), nulls("price").alias("b")).first()
        cl = cleaned.agg(nulls("product_id").alias("a"), nulls("price").alias("b")).first()
        cl_dup = repeated_values(cleaned, "product_id")
        sm = summary.agg(nulls("source").alias("a"), nulls("total_products").alias("b")).first()
        ft = features.agg(nulls("product_id").alias("a"), F.count_if(F.col("price") < 0).alias("b")).first()
        ft_dup = repeated_values(features, "product_id")
        cp = comparison.agg(nulls("avg_price").alias("a")).first()
    finally:
        cleaned.unpersist()
    tests = [
        ("stage_prices", "product_id", "not_null", "error", st.a),
        ("stage_prices", "price", "not_null", "error", st.b),
        ("latest_prices", "product_id", "not_null", "error", cl.a),
        ("latest_prices", "product_id", "unique", "warn", cl_dup),
        ("latest_prices", "price", "not_null", "error", cl.b),
        ("source_category_summary", "source", "not_null", "error", sm.a),
        ("source_category_summary", "total_products", "not_null", "error", sm.b),
        ("analysis_features", "product_id", "unique", "error", ft_dup),
        ("analysis_features", "product_id", "not_null", "error", ft.a),
        ("analysis_features", "price", "accepted_range", "error", ft.b),
        ("retailer_comparison", "avg_price", "not_null", "error", cp.a),
    ]
    rows = []
    for model, col, test, severity, failures in tests:
        failures = int(failures)
        status = "pass" if failures == 0 else ("warn" if severity == "warn" else "fail")
        rows.append((model, col, test, severity, failures, status))
    return spark.createDataFrame(rows, MODEL_TESTS_RESULT)


def profile(df: DataFrame) -> DataFrame:
    """Rows, percent missing per column (NaN as missing) and exact duplicate rows."""
    spark = df.sparkSession
    missing = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        test = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        missing.append(F.count_if(test).alias(f.name))
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *missing).first().asDict()
    dup = (df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("d")).first()["d"])
    total = stats["__rows"]
    rows = [(c, total, (100.0 * stats[c] / total) if total else 0.0, int(dup)) for c in df.columns]
    return spark.createDataFrame(rows, "column_name string, rows bigint, missing_pct double, duplicate_rows bigint")


def value_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per (source, category), per-source subtotals and a grand total."""
    counted = (cleaned.rollup("source", "category")
               .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("g")))
    level = F.when(F.col("g") == 0, "pair").when(F.col("g") == 1, "source").otherwise("total")
    return (counted.select(level.alias("level"), "source", "category", "rows")
            .orderBy(F.col("rows").desc(), "level", F.col("source").asc_nulls_first(),
                     F.col("category").asc_nulls_first()))


def image_coverage(cleaned: DataFrame) -> DataFrame:
    has = F.coalesce(unicode_trim("image_url") != "", F.lit(False))
    counted = (cleaned.rollup("source")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(has).alias("with_image"),
                    F.grouping_id().alias("g")))
    return counted.select(F.when(F.col("g") == 0, "source").otherwise("total").alias("level"),
                          "source", "rows", "with_image",
                          (F.col("rows") - F.col("with_image")).alias("without_image"),
                          (100.0 * F.col("with_image") / F.col("rows")).alias("pct_with"))


def discount_coverage(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(F.count(F.lit(1)).alias("total_rows"),
                       F.count_if(F.col("discount_pct") > 0).alias("discounted_rows"),
                       F.max("discount_pct").alias("max_discount"),
                       F.count_if(F.col("old_price") > F.col("price")).alias("old_above_price"))


def model_readiness(catalog: DataFrame, minimum: int = 10) -> DataFrame:
    cols = ("price", "discount_pct", "rating", "scraped_at")
    complete = None
    for c in cols:
        t = F.col(c).isNotNull()
        complete = t if complete is None else complete & t
    out = catalog.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("price").isNull()).alias("null_price"),
                      F.count_if(F.col("discount_pct").isNull()).alias("null_discount"),
                      F.count_if(F.col("rating").isNull()).alias("null_rating"),
                      F.count_if(F.col("scraped_at").isNull()).alias("null_scraped_at"),
                      F.count_if(complete).alias("complete_rows"))
    return out.withColumn("enough", F.col("complete_rows") >= minimum)


def leak_check(catalog: DataFrame, words: list[str]) -> DataFrame:
    """Per banned word, the surviving rows and those still containing it (one scan)."""
    lname = F.lower(F.col("name"))
    aggs = [F.count(F.lit(1)).alias("surviving_rows")]
    aggs += [F.count_if(F.coalesce(lname.contains(F.lit(w)), F.lit(False))).alias(f"w{i}")
             for i, w in enumerate(words)]
    wide = catalog.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(w).alias("word"), F.col(f"w{i}").alias("leaks"))
                      for i, w in enumerate(words)]) if words else F.array().cast(
        "array<struct<word:string,leaks:bigint>>")
    return wide.select(F.inline(pairs), "surviving_rows").select("word", "surviving_rows", "leaks")


def category_audit(cleaned: DataFrame, whitelist=("Informatique", "Telephones & Smartphones", "Electromenager"),
                   words=("tv", "tablet", "ipad")) -> DataFrame:
    rows = F.count(F.lit(1))
    return (cleaned.groupBy("category")
            .agg(rows.alias("rows"),
                 F.when(F.col("category").isin(*whitelist), F.lit(0)).otherwise(rows).cast("long")
                 .alias("outside_whitelist"),
                 F.count_if(F.coalesce(contains_any(F.lower(F.col("name")), words), F.lit(False)))
                 .alias("tv_or_tablet")))


def table_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: columns, rows, whether every image is missing, price range."""
    spark: SparkSession | None = None
    out = None
    for name, df in tables.items():
        spark = df.sparkSession
        has_price = "price" in df.columns
        price = nan_to_null(F.col("price")) if has_price else F.lit(None).cast("double")
        image_all_null = (F.count("image_url") == 0) if "image_url" in df.columns else F.lit(True)
        part = df.agg(F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"),
                      F.count(F.lit(1)).alias("rows"), image_all_null.alias("image_all_null"),
                      F.min(price).alias("min_price"), F.max(price).alias("max_price"))
        out = part if out is None else out.unionByName(part)
    return out


def freshness(cleaned: DataFrame) -> DataFrame:
    return cleaned.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("source").alias("sources"),
                       F.max("scraped_at").alias("last_scraped"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def feed_image_coverage(parsed: DataFrame) -> DataFrame:
    """Crawl records with an image, per retailer and in all, and the key that each one's first image has.

    White space counts as a value. Without any records, only the total row is left.
    """
    keys = ("image_url", "image", "img")
    first = F.coalesce(*[F.when(F.col(key) != "", F.lit(key)) for key in keys])
    counts = {"rows": F.count("*"), "with_image": F.count(first),
              **{f"from_{key}": F.count_if(first == key) for key in keys}}
    per = parsed.groupBy(F.col("retailer").alias("source")).agg(*[value.alias(name) for name, value in counts.items()])
    total = per.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    both = per.withColumn("level", F.lit("source")).unionByName(
        total.withColumn("level", F.lit("total")).withColumn("source", F.lit(None).cast("string")))
    return both.select("level", "source", "rows", "with_image", (F.col("rows") - F.col("with_image")).alias("without_image"),
                       F.try_divide(100.0 * F.col("with_image"), F.col("rows")).alias("pct_with"), *[f"from_{key}" for key in keys])
