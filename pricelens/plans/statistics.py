"""Statistics jobs over the catalogue and the analysis mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import differences, marts, panel, stats
from pricelens.plans.inputs import Inputs, cached, local_copy


def _features(inputs: Inputs) -> DataFrame:
    return marts.analysis_features(inputs.cleaned)


def regression_inputs(catalog: DataFrame) -> DataFrame:
    """Catalogue rows for the price regression, with scraped_at kept for ordering.

    Missing discount and rating become 0; rows without price or time go;
    time_norm = (t - min t) / (max t - min t + 1) in epoch seconds.
    """
    rows = (catalog.select("product_id", "price", F.coalesce("discount_pct", F.lit(0.0)).alias("discount_pct"),
                           F.coalesce("rating", F.lit(0.0)).alias("rating"), "scraped_at")
            .filter(F.col("price").isNotNull() & F.col("scraped_at").isNotNull())
            .withColumn("t", F.unix_micros("scraped_at") / F.lit(1e6)))
    b = rows.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    lo = b.lo if b.lo is not None else 0.0
    hi = b.hi if b.hi is not None else 0.0
    return rows.withColumn("time_norm", (F.col("t") - F.lit(lo)) / F.lit(hi - lo + 1.0)).drop("t")


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_inputs(Inputs(spark, data_dir).catalog()).select(
        "product_id", "price", "discount_pct", "rating", "time_norm")


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return stats.price_regression(regression_inputs(cat))


def retailer_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(_features(Inputs(spark, data_dir))) as feats:
        return stats.retailer_regression(feats)


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return stats.regression_summary(regression_inputs(cat), "price", ["discount_pct", "rating", "time_norm"],
                                        "scraped_at", ["product_id"])


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return local_copy(stats.describe(cat, ["price", "discount_pct", "rating"]))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(_features(Inputs(spark, data_dir)), ["price", "discount_pct", "rating"])


def iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    with cached(_features(Inputs(spark, data_dir))) as feats:
        return stats.iqr_outliers(feats, "price", "product_id", k)


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return local_copy(stats.histogram(cat, "price", bins))


def discount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog().filter(F.col("discount_pct") > 0)) as cat:
        return local_copy(stats.histogram(cat, "discount_pct", bins))


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    with cached(marts.source_residuals(Inputs(spark, data_dir).catalog())) as res:
        return local_copy(stats.histogram(res, "residual", bins))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return local_copy(stats.box_summary(cat, "price", "source"))


def price_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return local_copy(stats.density(cat, "price", points))


def t_test(spark: SparkSession, data_dir: str, a: str = "souk.example",
           b: str = "globalmart.example") -> DataFrame:
    return stats.t_test(Inputs(spark, data_dir).catalog(), "price", "source", a, b)


def anova_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.one_way_anova(Inputs(spark, data_dir).catalog(), "price", "source")


def anova_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.one_way_anova(Inputs(spark, data_dir).catalog(), "price", "virtual_category")


def anova_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.anova_table(_features(Inputs(spark, data_dir)), "price", "source")


def mean_intervals(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    return stats.mean_intervals(Inputs(spark, data_dir).catalog(), "price", "source", level)


def mann_whitney(spark: SparkSession, data_dir: str, cat1: str = "Informatique",
                 cat2: str = "Smartphones") -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return stats.mann_whitney(cat, "price", "virtual_category", cat1, cat2)


def effect_size(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return stats.effect_size(cat, "price", "source", a, b)


def statistical_power(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None,
                      alpha: float = 0.05) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return stats.statistical_power(cat, "price", "source", a, b, alpha)


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(_features(Inputs(spark, data_dir))) as feats:
        return stats.normality_test(feats, "price")


def tukey_hsd(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    return stats.tukey_hsd(_features(Inputs(spark, data_dir)), "price", "source", alpha)


def difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether catalogue prices differ between retailers, in level and in spread."""
    with cached(Inputs(spark, data_dir).catalog()) as cat:
        return differences.difference_tests(cat, "price", "source")


def panel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How discount, rating and time go with the price of one and the same product."""
    return panel.panel_regression(Inputs(spark, data_dir).history)
