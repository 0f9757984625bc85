"""From crawl records to typed rows: field parsing, raw loading, imports,
classified-ad triage and the keyed price-history archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.categories import category_from_name, category_from_url, is_junk_listing
from pricelens.functions.identity import history_key, sequence_id
from pricelens.functions.parsing import (PLAIN_DECIMAL, parse_percent, parse_price_by, parse_rating,
                                         parse_timestamp)
from pricelens.functions.text import blank_to_null, first_non_empty, fold_accents, unicode_trim
from pricelens.operators.common import ordered_position
from pricelens.rules import CatalogRules


@dataclass(frozen=True)
class Retailers:
    """The retailer configuration table as literal lookups (a handful of rows)."""

    by_file: dict[str, str]
    dialect: dict[str, str]
    origin: dict[str, str]
    profile: dict[str, str]

    @classmethod
    def load(cls, retailers: DataFrame) -> "Retailers":
        rows = retailers.collect()
        return cls(by_file={r.feed_file: r.source for r in rows if r.feed_file},
                   dialect={r.source: r.price_dialect for r in rows if r.source},
                   origin={r.source: r.site_origin for r in rows if r.source},
                   profile={r.source: r.page_profile for r in rows if r.source})

    @staticmethod
    def _lookup(mapping: dict[str, str], key: Column) -> Column:
        if not mapping:
            return F.lit(None).cast("string")
        m = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
        return F.try_element_at(m, key)

    def source_for_file(self, file_name: Column) -> Column:
        return self._lookup(self.by_file, file_name)

    def dialect_of(self, source: Column) -> Column:
        return self._lookup(self.dialect, source)

    def origin_of(self, source: Column) -> Column:
        return self._lookup(self.origin, source)

    def sources_with_profile(self, profile: str) -> list[str]:
        return sorted(s for s, p in self.profile.items() if p == profile)


def file_name(path: Column) -> Column:
    """Path part after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parse_listing_fields(feed: DataFrame, retailers: Retailers) -> DataFrame:
    """Typed values of each record's printed price, old price, discount, rating and time."""
    retailer = F.coalesce(blank_to_null(F.col("source")), retailers.source_for_file(file_name(F.col("feed_file"))))
    with_r = feed.withColumn("retailer", retailer)
    dialect = retailers.dialect_of(F.col("retailer"))
    return with_r.select(
        "*",
        parse_price_by(F.col("price"), dialect).alias("price_value"),
        parse_price_by(F.col("old_price"), dialect).alias("old_price_value"),
        parse_percent(F.col("discount")).alias("discount_value"),
        parse_rating(F.col("rating")).alias("rating_value"),
        parse_timestamp(F.col("scraped_at")).alias("scraped_ts"),
    )


PARSED_COLUMNS = ["feed_file", "record_no", "retailer", "price_value", "old_price_value",
                  "discount_value", "rating_value", "scraped_ts"]


def load_listings(parsed: DataFrame, fold_category_accents: bool = False) -> DataFrame:
    """Raw eleven-column rows (plus record identity) from parsed feed records."""
    category = F.coalesce(F.col("category"), F.lit(""))
    if fold_category_accents:
        category = fold_accents(category)
    empty_price = F.coalesce(F.trim(F.col("price")), F.lit("")) == ""
    return parsed.select(
        "feed_file", "record_no",
        F.coalesce(first_non_empty("name", "title", "product_name"), F.lit("")).alias("product_name"),
        F.when(empty_price, F.lit(0.0)).otherwise(F.col("price_value")).alias("price"),
        F.when(F.col("old_price_value") != 0, F.col("old_price_value")).alias("old_price"),
        F.col("discount_value").alias("discount_pct"),
        F.col("rating_value").alias("rating"),
        F.coalesce(F.col("currency"), F.lit("MAD")).alias("currency"),
        category.alias("category"),
        first_non_empty("image_url", "image", "img").alias("image_url"),
        F.col("retailer").alias("source"),
        F.coalesce(F.col("url"), F.lit("")).alias("url"),
        F.col("scraped_ts").alias("scraped_at"),
    )


def _label(retailer: str) -> str:
    return retailer.split(".", 1)[0]


def import_listings(parsed: DataFrame, retailer: str, now, derive_discount: bool = True) -> DataFrame:
    """One retailer's records with a positive price, as cleaned rows with
    defaults and generated ids numbered in (feed_file, record_no) order."""
    rows = parsed.filter((F.col("retailer") == retailer) & (F.col("price_value") > 0))
    rows = ordered_position(rows, "feed_file", "record_no")
    price = F.col("price_value")
    old = F.when(F.coalesce(F.col("old_price_value"), F.lit(0.0)) != 0, F.col("old_price_value")).otherwise(price)
    if derive_discount:
        discount = F.when(old > price, F.round((old - price) / old * 100, 1)).otherwise(F.lit(0.0))
    else:
        discount = F.coalesce(F.col("discount_value"), F.lit(0.0))
    name = F.coalesce(first_non_empty("name", "title", "product_name"), F.lit("Unknown"))
    return rows.select(
        "feed_file", "record_no",
        sequence_id(_label(retailer), F.col("position")).alias("product_id"),
        F.substring(name, 1, 500).alias("name"),
        price.alias("price"), old.alias("old_price"), discount.alias("discount_pct"),
        F.coalesce(F.col("rating_value"), F.lit(4.0)).alias("rating"),
        F.lit("MAD").alias("currency"),
        F.coalesce(F.col("category"), F.lit("Informatique")).alias("category"),
        F.lit(retailer).alias("source"),
        F.coalesce(F.col("scraped_ts"), F.lit(now).cast("timestamp")).alias("scraped_at"),
        F.lit(None).cast("string").alias("image_url"),
        F.lit(None).cast("string").alias("url"),
    )


def junk_flags(feed: DataFrame, rules: CatalogRules) -> DataFrame:
    title = F.coalesce(first_non_empty("product_name", "name", "title"), F.lit("Unknown"))
    return feed.select("feed_file", "record_no", title.alias("title"),
                       is_junk_listing(title, F.col("url"), rules).alias("is_junk"))


def categorize_by_url(feed: DataFrame, rules: CatalogRules) -> DataFrame:
    return feed.select("feed_file", "record_no", "url",
                       category_from_url(F.col("url"), rules).alias("url_category"))


def categorize_by_name(parsed: DataFrame, rules: CatalogRules, retailer: str = "voltia.example") -> DataFrame:
    title = first_non_empty("name", "title", "product_name")
    return (parsed.filter((F.col("retailer") == retailer) & title.isNotNull())
            .select("feed_file", "record_no", title.alias("name"),
                    category_from_name(title, F.col("category"), rules).alias("derived_category")))


def triage(parsed: DataFrame, rules: CatalogRules, now, retailer: str = "bazar.example",
           max_price: float = 50000) -> DataFrame:
    """Classified-ad records with a reject reason (junk, no_category, no_price)
    and, for accepted rows, the import defaults and a generated id."""
    rows = ordered_position(parsed.filter(F.col("retailer") == retailer), "feed_file", "record_no")
    title = F.coalesce(first_non_empty("product_name", "name", "title"), F.lit("Unknown"))
    junk = is_junk_listing(title, F.col("url"), rules)
    url_cat = category_from_url(F.col("url"), rules)
    text = F.replace(F.replace(F.col("price"), F.lit(" "), F.lit("")), F.lit("DH"), F.lit(""))
    value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    bad_price = F.col("price").isNull() | value.isNull() | (value <= 0) | (value > max_price)
    reason = (F.when(F.coalesce(junk, F.lit(False)), "junk")
              .when(url_cat.isNull(), "no_category")
              .when(bad_price, "no_price"))
    staged = rows.select("*", reason.alias("reject_reason"), value.alias("__price"),
                         url_cat.alias("__cat"), title.alias("__title"))
    ok = F.col("reject_reason").isNull()
    return staged.select(
        "feed_file", "record_no", "reject_reason",
        F.when(ok, sequence_id(_label(retailer), F.col("position"))).alias("product_id"),
        F.substring(F.col("__title"), 1, 500).alias("name"),
        F.when(ok, F.col("__price")).alias("price"),
        F.when(ok, F.col("__cat")).alias("category"),
        F.when(ok, F.col("__price")).alias("old_price"),
        F.when(ok, F.lit(0.0)).alias("discount_pct"),
        F.when(ok, F.lit(4.0)).alias("rating"),
        F.coalesce(F.col("scraped_ts"), F.lit(now).cast("timestamp")).alias("scraped_at"),
        F.col("url"), F.col("image_url"),
    )


ARCHIVE_COLUMNS = ["row_key", "source", "price_cf", "metadata_cf", "agg_cf"]


def history_rows(parsed: DataFrame, now) -> DataFrame:
    """Keyed history rows in three column families; the last write to a
    (row_key, source) wins, in feed_file then record_no order."""
    title = unicode_trim(first_non_empty("name", "title", "product_name"))
    now_ts = F.lit(now).cast("timestamp")
    ts = F.coalesce(F.col("scraped_ts"), now_ts)
    current = F.coalesce(F.col("price_value"), F.lit(0.0))
    old = F.when(F.coalesce(F.col("old_price_value"), F.lit(0.0)) != 0, F.col("old_price_value")).otherwise(current)
    discount = F.coalesce(F.col("discount_value"), F.lit(0.0))
    rows = parsed.filter(F.coalesce(title, F.lit("")) != "").select(
        history_key(title, ts).alias("row_key"),
        F.col("retailer").alias("source"),
        F.struct(current.alias("current_price"), old.alias("old_price"), discount.alias("discount_pct"),
                 F.coalesce(F.col("currency"), F.lit("MAD")).alias("currency")).alias("price_cf"),
        F.struct(title.alias("name"), F.col("category"), F.col("retailer").alias("source"),
                 F.col("rating"), F.col("url"), ts.alias("scraped_at")).alias("metadata_cf"),
        F.struct(F.round(old - current, 2).alias("price_change"), (discount > 0).alias("is_discounted"),
                 now_ts.alias("last_updated")).alias("agg_cf"),
        F.col("feed_file"), F.col("record_no"))
    # Last write wins: a combinable max over (feed_file, record_no, row).
    latest = (rows.groupBy("row_key", "source")
              .agg(F.max(F.struct("feed_file", "record_no", "price_cf", "metadata_cf", "agg_cf")).alias("w")))
    return latest.select("row_key", "source", "w.price_cf", "w.metadata_cf", "w.agg_cf")


def fill_metadata(df: DataFrame, source: str, now) -> DataFrame:
    """Fill source and scraped_at where missing or empty."""
    return (df.withColumn("source", F.coalesce(blank_to_null(F.col("source")), F.lit(source)))
            .withColumn("scraped_at", F.coalesce(F.col("scraped_at").cast("timestamp"),
                                                 F.lit(now).cast("timestamp"))))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Concatenate retailer feeds whose fields differ, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
