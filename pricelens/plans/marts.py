"""Mart jobs over the cleaned table and the history; each mart is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import kpis, marts
from pricelens.operators.prepare import is_valid
from pricelens.plans.inputs import Inputs, cached, local_copy
from pricelens.sources import sinks


def source_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.materialize(marts.source_category_summary(Inputs(spark, data_dir).cleaned),
                             "prices_aggregated")


def daily_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.materialize(marts.daily_price_trends(Inputs(spark, data_dir).cleaned),
                             "mart_price_trends")


def daily_history_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_history_trends(Inputs(spark, data_dir).history)


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.materialize(marts.volatility(Inputs(spark, data_dir).cleaned),
                             "mart_volatility_analysis")


def retailer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).cleaned) as cleaned:
        return sinks.materialize(marts.retailer_comparison(cleaned), "mart_retailer_comparison")


def retailer_comparison_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    with cached(Inputs(spark, data_dir).cleaned) as cleaned:
        return local_copy(marts.retailer_comparison_by_group(cleaned))


def analysis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sinks.materialize(marts.analysis_features(Inputs(spark, data_dir).cleaned),
                             "mart_analysis_full")


def price_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing indicators by day, 7 days, 30 days and month; the stored table is fully refreshed."""
    return sinks.materialize(kpis.price_kpis(Inputs(spark, data_dir).staged, is_valid()), "price_kpis")
