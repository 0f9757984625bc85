"""Catalogue jobs: the prepared tables, the filtered catalogue and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.categories import virtual_category
from pricelens.operators import browse, marts, matching
from pricelens.operators.catalog import filter_funnel as funnel_op
from pricelens.plans.inputs import Inputs, cached, local_copy
from pricelens.schemas import CATALOG_COLUMNS
from pricelens.session import new_location
from pricelens.sources import sinks


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged view of the raw observations (published as a temporary view)."""
    return sinks.materialize(Inputs(spark, data_dir).staged, "stg_prices", kind="view")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).history


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned table, written in place of the previous one and read back."""
    inputs = Inputs(spark, data_dir)
    return sinks.materialize(inputs.cleaned, inputs.cleaned_name)


def virtual_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = Inputs(spark, data_dir).cleaned
    return cleaned.select("product_id", "name", "category", "source",
                          virtual_category(F.col("name"), F.col("category")).alias("virtual_category"))


def catalog_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).catalog("as_served").select(*CATALOG_COLUMNS)


def catalog_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).catalog("strict").select(*CATALOG_COLUMNS)


def catalog_whole_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).catalog("whole_words").select(*CATALOG_COLUMNS)


def search_catalog(spark: SparkSession, data_dir: str, source: str | None = None,
                   category: str | None = None, search: str | None = "nexon 256") -> DataFrame:
    cat = Inputs(spark, data_dir).catalog()
    return browse.search_catalog(cat, source, category, search).select(
        "product_id", "name", "source", "virtual_category", "price")


def browse_products(spark: SparkSession, data_dir: str, source: str | None = None,
                    category: str | None = None, search: str | None = None, page: int = 1,
                    limit: int = 50, sort_by: str = "newest") -> DataFrame:
    return browse.browse(Inputs(spark, data_dir).catalog(), source, category, search, page, limit, sort_by)


def full_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.full_data(Inputs(spark, data_dir).catalog())


def export_catalog_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    extract = browse.full_data(Inputs(spark, data_dir).catalog()).drop("product_id")
    return sinks.export_csv(extract, path or new_location(spark, "catalog-csv"))


def catalog_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = Inputs(spark, data_dir).catalog().select(*CATALOG_COLUMNS)
    return sinks.to_json_records(cat, "product_id")


def top_discounts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    return browse.top_discounts(Inputs(spark, data_dir).catalog(), limit)


def discount_alerts(spark: SparkSession, data_dir: str, threshold: float = 10,
                    limit: int = 100) -> DataFrame:
    return browse.discount_alerts(Inputs(spark, data_dir).catalog(), threshold, limit)


def alert_feed(spark: SparkSession, data_dir: str, source: str = "souk.example",
               sort_by: str = "highest", capped: bool = True) -> DataFrame:
    alerts = browse.discount_alerts(Inputs(spark, data_dir).catalog(), 10, 100 if capped else None)
    return browse.alert_feed(alerts, source, sort_by)


def major_price_drops(spark: SparkSession, data_dir: str, threshold: float = 20,
                      limit: int = 15) -> DataFrame:
    return browse.major_price_drops(Inputs(spark, data_dir).cleaned, threshold, limit)


def keyword_samples(spark: SparkSession, data_dir: str, words: list[str] | None = None,
                    k: int = 5) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    chosen = list(words) if words is not None else list(inputs.rules.terms("unbounded_terms"))
    return browse.keyword_samples(inputs.cleaned, chosen, k)


def discount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.discount_tiers(Inputs(spark, data_dir).catalog())


def collapse_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.collapse_offers(Inputs(spark, data_dir).catalog())


def market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.market_stats(Inputs(spark, data_dir).catalog())


def by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.by_category(Inputs(spark, data_dir).catalog())


def descriptive(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as rows:
        return local_copy(marts.descriptive(rows))


def distinct_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.distinct_product_counts(Inputs(spark, data_dir).catalog())


def source_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).catalog()) as rows:
        return local_copy(marts.source_rollup(rows))


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.market_share(Inputs(spark, data_dir).catalog())


def price_matrix(spark: SparkSession, data_dir: str, sources: list[str] | None = None) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return marts.price_matrix(inputs.catalog(), sources if sources is not None else inputs.retailer_sources())


def source_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.source_residuals(Inputs(spark, data_dir).catalog())


def source_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.source_trends(Inputs(spark, data_dir).catalog())


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return funnel_op(inputs.cleaned, inputs.rules)


def price_gap(spark: SparkSession, data_dir: str, similarity: float = 0.7) -> DataFrame:
    """What the other retailers charge for each product, found by its title."""
    return matching.price_gap(Inputs(spark, data_dir).cleaned, similarity)
