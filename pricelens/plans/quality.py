"""Quality suites, schema tests, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import marts, quality
from pricelens.operators.catalog import rule_diff as rule_diff_op
from pricelens.plans.inputs import Inputs


def quality_suite_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = Inputs(spark, data_dir).staged
    return quality.run_suite(quality.price_suite_view(staged), quality.price_suite_checks())


def quality_suite_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    meta = Inputs(spark, data_dir).table("product_metadata")
    return quality.run_suite(meta, quality.metadata_suite_checks())


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    cleaned = inputs.cleaned
    return quality.model_tests(inputs.staged, cleaned, marts.source_category_summary(cleaned),
                               marts.analysis_features(cleaned), marts.retailer_comparison(cleaned))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile(Inputs(spark, data_dir).table("price_observations"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_counts(Inputs(spark, data_dir).cleaned)


def image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.image_coverage(Inputs(spark, data_dir).cleaned)


def discount_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.discount_coverage(Inputs(spark, data_dir).cleaned)


def model_readiness(spark: SparkSession, data_dir: str, minimum: int = 10) -> DataFrame:
    return quality.model_readiness(Inputs(spark, data_dir).catalog(), minimum)


def leak_check(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    chosen = list(words) if words is not None else list(inputs.rules.terms("listing_junk"))
    return quality.leak_check(inputs.catalog(), chosen)


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_audit(Inputs(spark, data_dir).cleaned)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return quality.table_audit({"price_observations": inputs.table("price_observations"),
                                "cleaned": inputs.cleaned,
                                "image_refs": inputs.table("image_refs")})


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.freshness(Inputs(spark, data_dir).cleaned)


def distinct_values(spark: SparkSession, data_dir: str, column: str = "category") -> DataFrame:
    return quality.distinct_values(Inputs(spark, data_dir).table("price_observations"), column)


def rule_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return rule_diff_op(inputs.cleaned, inputs.rules)
