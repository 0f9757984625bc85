"""Whole jobs over the generated tables: idempotence, error bounds, round trips."""

import os

from pyspark.sql import functions as F
from pricelens.operators.ingest import Retailers, load_listings, parse_listing_fields
from pricelens.operators.quality import feed_image_coverage
from pricelens.plans import extraction
from pricelens.plans.inputs import Inputs
from pricelens.session import new_location
from pricelens.sources.listings import read_listings


def test_feed_images_count_once_under_their_first_key(spark):
    rows = [("a", "x", "y", None), ("a", "", None, "z"), ("a", None, " ", None), (None, None, "", None)]
    feed = spark.createDataFrame(rows, "retailer string, image_url string, image string, img string")
    got = {(r.level, r.source): tuple(r)[2:] for r in feed_image_coverage(feed).collect()}
    assert got == {("source", "a"): (3, 3, 0, 100.0, 1, 1, 1), ("source", None): (1, 0, 1, 0.0, 0, 0, 0),
                   ("total", None): (4, 3, 1, 75.0, 1, 1, 1)}
    assert [tuple(r) for r in feed_image_coverage(feed.limit(0)).collect()] == [("total", None, 0, 0, 0, None, 0, 0, 0)]


def test_scraped_feed_loads_back(spark, sf001):
    out = new_location(spark, "feed-test")
    written = extraction.scrape_pages_to_feed(spark, sf001, out)
    records = read_listings(spark, out + "/*/*.json")
    assert records.count() == written.count()
    retailers = Retailers.load(Inputs(spark, sf001).table("retailers"))
    raw = load_listings(parse_listing_fields(records, retailers))
    assert raw.filter(F.col("source").isNull()).count() == 0
    # A missing printed price loads as 0; every parsed price comes back unchanged.
    got = sorted(r.price for r in raw.filter(F.col("price") != 0).select("price").collect())
    want = sorted(r.price for r in written.filter(F.col("price").isNotNull() & (F.col("price") != 0))
                  .select("price").collect())
    assert got == want
