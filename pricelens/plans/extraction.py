"""Extraction jobs over stored listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import extract
from pricelens.plans.inputs import Inputs
from pricelens.sources.listings import write_listings
from pricelens.sources.sinks import warehouse_path


def _setup(spark: SparkSession, data_dir: str):
    inputs = Inputs(spark, data_dir)
    return inputs, inputs.table("listing_pages"), inputs.retailers


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, r = _setup(spark, data_dir)
    return extract.extract_product_cards(pages, r)


def extract_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, r = _setup(spark, data_dir)
    return extract.extract_search_results(pages, r)


def extract_product_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, pages, r = _setup(spark, data_dir)
    return extract.extract_product_grid(pages, r, inputs.rules)


def extract_jsonld_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, r = _setup(spark, data_dir)
    return extract.extract_jsonld_offers(pages, r)


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, r = _setup(spark, data_dir)
    return extract.extract_next_links(pages, r)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pages, r = _setup(spark, data_dir)
    return extract.classify_pages(pages, r)


def scrape_pages_to_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Extract every page and write one JSON-lines listing output per retailer, in place of the previous one."""
    inputs, pages, r = _setup(spark, data_dir)
    rows = extract.scrape_pages(pages, r, inputs.rules)
    write_listings(rows, path or warehouse_path(spark, "listing_output"))
    return rows
