"""Feed loading, imports, triage, history rows, quality suites and sink round trips."""

import base64
import json
import os
import tempfile

from pyspark.sql import functions as F

from pricelens.operators import images, ingest, quality
from pricelens.rules import CatalogRules
from pricelens.schemas import LISTING_FEED, LISTING_TEXT_FIELDS, RETAILERS
from pricelens.sources import sinks

NBSP = "\u00a0"
RETAILER_ROWS = [
    ("souk.example", "souk_ma.json", "https://www.souk.example", "product_cards", "comma_thousands_dhs", "MAD"),
    ("globalmart.example", "globalmart_ma.json", "https://www.globalmart.example", "search_results",
     "mad_comma_decimal", "MAD"),
    ("bazar.example", "bazar_ma.json", "https://www.bazar.example", "jsonld_offers", "spaces_comma_decimal", "MAD"),
]
RULES = CatalogRules(lists={
    "url_sections": ("immobilier", "voitures"), "listing_junk": ("villa", "voiture"),
    "url_computing": ("informatique",), "url_phone": ("telephones",), "url_appliance": ("electromenager",)})


def feed(spark, records):
    rows = []
    for file, no, fields in records:
        rows.append((file, no, *[fields.get(f) for f in LISTING_TEXT_FIELDS]))
    return spark.createDataFrame(rows, LISTING_FEED)


def retailers(spark):
    return ingest.Retailers.load(spark.createDataFrame(RETAILER_ROWS, RETAILERS))


def test_load_listings(spark):
    df = feed(spark, [
        ("c/1/souk_ma.json", 0, {"name": " ", "title": "Galaxy A15", "price": "1,299.00 Dhs", "old_price": "0",
                                 "discount": "-25%", "rating": "4.3 out of 5", "scraped_at": "1767225600"}),
        ("c/1/souk_ma.json", 1, {"name": "TV", "price": "", "image": "i.jpg", "scraped_at": "junk"}),
        ("c/2/globalmart_ma.json", 0, {"title": "Nexon", "price": f"MAD{NBSP}899,50", "source": "",
                                       "category": "Téléphones"}),
        ("c/2/globalmart_ma.json", 1, {"title": "Broken", "price": "Prix à discuter", "source": "bazar.example"}),
    ])
    raw = {(r.feed_file, r.record_no): r for r in
           ingest.load_listings(ingest.parse_listing_fields(df, retailers(spark)), True).collect()}
    a = raw[("c/1/souk_ma.json", 0)]
    assert (a.product_name, a.price, a.old_price, a.discount_pct, a.rating, a.source) == \
        ("Galaxy A15", 1299.0, None, -25.0, 4.3, "souk.example")
    assert a.scraped_at.year == 2026 and a.currency == "MAD" and a.category == "" and a.url == ""
    b = raw[("c/1/souk_ma.json", 1)]
    assert (b.price, b.image_url, b.scraped_at) == (0.0, "i.jpg", None)
    c = raw[("c/2/globalmart_ma.json", 0)]
    assert (c.price, c.source, c.category) == (899.5, "globalmart.example", "Telephones")
    assert raw[("c/2/globalmart_ma.json", 1)].price is None


def test_import_and_triage(spark):
    recs = [("f/a/globalmart_ma.json", i, {"title": f"Item {i}", "price": f"MAD{NBSP}{p}",
                                            "old_price": f"MAD{NBSP}{o}" if o else None})
            for i, (p, o) in enumerate([("100,00", "200,00"), ("0", None), ("50,00", "40,00"), ("75,00", "0")])]
    parsed = ingest.parse_listing_fields(feed(spark, recs), retailers(spark))
    out = ingest.import_listings(parsed, "globalmart.example", "2026-04-15 00:00:00").orderBy("record_no").collect()
    assert [base64.b64decode(r.product_id).decode() for r in out] == ["globalmart_0000", "globalmart_0001",
                                                                      "globalmart_0002"]
    assert [(r.price, r.old_price, r.discount_pct) for r in out] == [(100.0, 200.0, 50.0), (50.0, 40.0, 0.0),
                                                                     (75.0, 75.0, 0.0)]
    assert all(r.rating == 4.0 and r.category == "Informatique" for r in out)

    bazar = [("b/bazar_ma.json", 0, {"product_name": "Villa", "price": "900 000 DH", "url": "https://b/informatique/1"}),
             ("b/bazar_ma.json", 1, {"product_name": "PC", "price": "5 000 DH", "url": "https://b/autre/2"}),
             ("b/bazar_ma.json", 2, {"product_name": "PC", "price": "Prix à discuter", "url": "https://b/informatique/3"}),
             ("b/bazar_ma.json", 3, {"product_name": "PC", "price": "60 000 DH", "url": "https://b/informatique/4"}),
             ("b/bazar_ma.json", 4, {"product_name": "PC", "price": "5 000 DH", "url": "https://b/informatique/5"})]
    parsed = ingest.parse_listing_fields(feed(spark, bazar), retailers(spark))
    t = ingest.triage(parsed, RULES, "2026-04-15 00:00:00").orderBy("record_no").collect()
    assert [r.reject_reason for r in t] == ["junk", "no_category", "no_price", "no_price", None]
    assert base64.b64decode(t[4].product_id).decode() == "bazar_0004" and t[4].price == 5000.0


def test_history_rows_last_write_wins(spark):
    recs = [("f/1/souk_ma.json", 0, {"name": " Galaxy ", "price": "1,000.00 Dhs", "discount": "10%",
                                     "scraped_at": "2026-01-05T08:00:00Z"}),
            ("f/2/souk_ma.json", 0, {"name": "Galaxy", "price": "900.00 Dhs", "old_price": "1,000.00 Dhs",
                                     "scraped_at": "2026-01-05T08:00:00"}),
            ("f/2/souk_ma.json", 1, {"name": "  ", "price": "1.00 Dhs"})]
    parsed = ingest.parse_listing_fields(feed(spark, recs), retailers(spark))
    out = ingest.history_rows(parsed, "2026-04-15 00:00:00").collect()
    assert len(out) == 1
    r = out[0]
    assert r.row_key.endswith("#20260105080000")
    assert (r.price_cf.current_price, r.price_cf.old_price, r.agg_cf.price_change, r.agg_cf.is_discounted) == \
        (900.0, 1000.0, 100.0, False)


def test_price_suite_on_sample(spark):
    # A three-row sample that passes every check.
    sample = spark.createDataFrame([("P001", 29.99, "2026-01-01", "globalmart", "Product A"),
                                    ("P002", 49.99, "2026-01-01", "souk", "Product B"),
                                    ("P003", 99.99, "2026-01-01", "globalmart", "Product C")],
                                   "product_id string, price double, timestamp string, platform string, product_name string")
    rows = quality.run_suite(sample, quality.price_suite_checks()).collect()
    assert len(rows) == 12 and all(r.success for r in rows)
    dup = sample.union(sample.limit(1)).withColumn("price", F.when(F.col("product_id") == "P002", float("nan"))
                                                   .otherwise(F.col("price")))
    got = {(r.check, r.column_name): r for r in quality.run_suite(dup, quality.price_suite_checks()).collect()}
    u = got[("expect_column_values_to_be_unique", "product_id")]
    assert (u.failed, u.failed_values) == (2, 1)
    assert got[("expect_column_values_to_not_be_null", "price")].failed == 1
    assert got[("suite", None)].failed == 2


def test_metadata_suite_on_sample(spark):
    sample = spark.createDataFrame([("P001", "Product A", "electronics", "globalmart", 4.5, 150),
                                    ("P002", "Product B", "clothing", "souk", 3.8, 89),
                                    ("P003", "Product C", "electronics", "globalmart", 4.2, 320)],
                                   "product_id string, product_name string, category string, platform string, "
                                   "rating double, reviews_count bigint")
    rows = quality.run_suite(sample, quality.metadata_suite_checks()).collect()
    assert len(rows) == 14 and all(r.success for r in rows)


def test_csv_round_trip(spark):
    # Names with quotes, commas and line breaks, made up for the test.
    rows = [('Écran "Pro", 27"', "souk.example", "TVs", 1999.5, None, 4.0),
            ("Line\r\nbreak", None, "Tablets", 10.0, 5.0, None)]
    df = spark.createDataFrame(rows, "name string, source string, category string, price double, "
                                     "discount_pct double, rating double")
    path = tempfile.mkdtemp(prefix="pricelens-csv-") + "/out"
    back = sinks.export_csv(df, path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8", newline="").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert '"name","source"' in text and "\r\n" in text


def test_json_records(spark):
    df = spark.createDataFrame([("a", float("nan"), None, "2026-01-05 08:00:00", "Téléviseur")],
                               "product_id string, price double, rating double, t string, name string") \
        .withColumn("scraped_at", F.col("t").cast("timestamp")).drop("t")
    rec = json.loads(sinks.to_json_records(df, "product_id").first().record)
    assert rec == {"product_id": "a", "price": None, "rating": None, "name": "Téléviseur",
                   "scraped_at": "2026-01-05T08:00:00.000000Z"}


def test_add_column_is_idempotent(spark):
    sinks.replace_table(spark.createDataFrame([("x", 1.0)], "name string, price double"), "widened_rows")
    first = sinks.add_column(spark, "widened_rows", "image_url").collect()
    second = sinks.add_column(spark, "widened_rows", "image_url").collect()
    assert first == second and [r.column_name for r in first] == ["name", "price", "image_url"]
    assert spark.table("widened_rows").first().image_url is None


def test_image_merge(spark):
    cleaned = spark.createDataFrame([("p1", "Galaxy", "old.jpg"), ("p2", "Other", None)],
                                    "product_id string, name string, image_url string")
    refs = spark.createDataFrame([("r1", 0, " Galaxy ", "a.jpg", "s", "2026-01-01 00:00:00"),
                                  ("r2", 0, "Galaxy", "b.jpg", "s", "2026-02-01 00:00:00"),
                                  ("r2", 1, "Galaxy", "", "s", "2026-03-01 00:00:00")],
                                 "ref_file string, record_no long, product_name string, image_url string, "
                                 "source string, captured_at string") \
        .withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    lookup = images.build_image_lookup(refs)
    assert lookup.collect()[0].image_url == "b.jpg"
    merged = {r.product_id: (r.image_url, r.updated) for r in images.merge_images(cleaned, lookup).collect()}
    assert merged == {"p1": ("b.jpg", True), "p2": (None, False)}
    again = images.merge_images(images.merge_images(cleaned, lookup).drop("updated"), lookup)
    assert {r.product_id: r.image_url for r in again.collect()} == {"p1": "b.jpg", "p2": None}
