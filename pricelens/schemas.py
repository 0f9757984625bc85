"""Declared schemas of the stored tables; inputs are never inferred."""

from pyspark.sql import types as T

S, D, L, I, TS, B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.TimestampType(), T.BooleanType())


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_OBSERVATIONS = struct(
    ("product_name", S), ("price", D), ("old_price", D), ("discount_pct", D), ("rating", D),
    ("currency", S), ("category", S), ("image_url", S), ("source", S), ("url", S),
    ("scraped_at", TS), ("loaded_at", TS))

# The raw warehouse table: eleven typed columns.
RAW = struct(
    ("product_name", S), ("price", D), ("old_price", D), ("discount_pct", D), ("rating", D),
    ("currency", S), ("category", S), ("image_url", S), ("source", S), ("url", S),
    ("scraped_at", TS))

# Crawl output records: every field is text as scraped.
LISTING_TEXT_FIELDS = ("name", "title", "product_name", "price", "old_price", "discount",
                       "discount_pct", "rating", "currency", "category", "image_url",
                       "image", "img", "url", "source", "scraped_at")
LISTING_FEED = struct(("feed_file", S), ("record_no", L), *[(f, S) for f in LISTING_TEXT_FIELDS])
LISTING_RECORD = struct(*[(f, S) for f in LISTING_TEXT_FIELDS])

LISTING_PAGES = struct(("page_id", L), ("retailer", S), ("url", S), ("category", S),
                       ("fetched_at", TS), ("http_status", I), ("html", S))

IMAGE_REFS = struct(("ref_file", S), ("record_no", L), ("product_name", S), ("image_url", S),
                    ("source", S), ("captured_at", TS))

PRODUCT_METADATA = struct(("product_id", S), ("product_name", S), ("category", S),
                          ("platform", S), ("rating", D), ("reviews_count", L))

RETAILERS = struct(("source", S), ("feed_file", S), ("site_origin", S), ("page_profile", S),
                   ("price_dialect", S), ("default_currency", S))

CATALOG_RULES = struct(("list_name", S), ("term", S), ("position", I))

STAGED = struct(
    ("product_id", S), ("name", S), ("price", D), ("old_price", D), ("discount_pct", D),
    ("rating", D), ("currency", S), ("category", S), ("source", S), ("scraped_at", TS),
    ("image_url", S), ("url", S))
STAGED_COLUMNS = [f.name for f in STAGED.fields]
CATALOG_COLUMNS = STAGED_COLUMNS + ["virtual_category"]

TABLES = {
    "price_observations": PRICE_OBSERVATIONS,
    "listing_feed": LISTING_FEED,
    "listing_pages": LISTING_PAGES,
    "image_refs": IMAGE_REFS,
    "product_metadata": PRODUCT_METADATA,
    "retailers": RETAILERS,
    "catalog_rules": CATALOG_RULES,
}
