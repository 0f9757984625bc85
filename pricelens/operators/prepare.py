"""Staging, the valid price history and the latest row per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.identity import product_id
from pricelens.functions.parsing import nan_to_null
from pricelens.functions.text import unicode_trim
from pricelens.schemas import STAGED_COLUMNS


def stage_prices(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with a product identity, a trimmed name and defaults.

    One row per raw row. NaN measures read as NULL; currency defaults to MAD
    and category to ''. The id hashes the untrimmed name followed by source.
    ``carry`` names extra input columns passed through unchanged.
    """
    return raw.select(
        product_id(F.col("product_name"), F.col("source")).alias("product_id"),
        unicode_trim("product_name").alias("name"),
        *[nan_to_null(F.col(c).cast("double")).alias(c)
          for c in ("price", "old_price", "discount_pct", "rating")],
        F.coalesce(F.col("currency"), F.lit("MAD")).alias("currency"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        F.col("source"),
        F.col("scraped_at").cast("timestamp").alias("scraped_at"),
        F.col("image_url"),
        F.col("url"),
        *[F.col(c) for c in carry],
    )


def is_valid() -> Column:
    """Whether a staged row has a price above 0, a name and an id."""
    return (F.col("price") > 0) & F.col("name").isNotNull() & F.col("product_id").isNotNull()


def price_history(staged: DataFrame) -> DataFrame:
    """Valid staged rows, not deduplicated."""
    return staged.filter(is_valid())


def latest_order() -> list[Column]:
    """The 'newest row first' order within a product.

    Latest scraped_at first (NULL oldest), then smallest url, price,
    old_price, discount_pct, rating, image_url, category, currency, each with
    NULLs last; name and source make the choice fully deterministic.
    """
    return [F.col("scraped_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("url", "price", "old_price", "discount_pct", "rating",
                                             "image_url", "category", "currency", "name", "source")]


def latest_prices(history: DataFrame) -> DataFrame:
    """The newest valid row per product_id (the cleaned table).

    ``row_number() == 1`` lets the optimizer insert a partial
    ``WindowGroupLimit`` before the shuffle: every scan task keeps only its
    best row per product, so a product holding a large share of all rows is
    reduced map-side, and the final limit after the shuffle sees at most one
    row per product per task.
    """
    w = Window.partitionBy("product_id").orderBy(*latest_order())
    return (history.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1)
            .select(*STAGED_COLUMNS))
