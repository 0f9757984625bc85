"""Generic sources, sinks and operators on small built rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pricelens.operators.catalog import exclude_substrings, name_length_filter
from pricelens.operators.images import merge_update
from pricelens.operators.ingest import fill_metadata, union_sources
from pricelens.sources import sinks
from pricelens.sources.listings import load_raw, read_csv_assets


def test_append_and_replace_source(spark):
    base = spark.createDataFrame([("a", "souk.example", 1.0), ("b", "bazar.example", 2.0)],
                                 "name string, source string, price double")
    sinks.replace_table(base, "generic_rows")
    assert sinks.append_rows(spark.createDataFrame([("c",)], "name string"), "generic_rows") == 1
    assert spark.table("generic_rows").filter(F.col("source").isNull()).count() == 1
    counts = sinks.replace_source(spark.createDataFrame([], "name string, price double"), "generic_rows", "bazar.example")
    after = spark.table("generic_rows")
    assert counts == {"deleted": 1, "inserted": 0}
    assert after.filter(F.col("source") == "bazar.example").count() == 0 and after.count() == 2


def test_replaced_tables_keep_their_readers_and_take_new_columns(spark):
    first = sinks.replace_table(spark.createDataFrame([("a",)], "name string"), "changing_rows")
    sinks.replace_table(spark.table("changing_rows").union(spark.table("changing_rows")), "changing_rows")
    assert first.count() == 1 and spark.table("changing_rows").count() == 2
    sinks.replace_table(spark.createDataFrame([(1, "a")], "id int, name string"), "changing_rows")
    assert spark.table("changing_rows").columns == ["id", "name"]


def test_load_raw_and_csv_assets(spark):
    folder = tempfile.mkdtemp(prefix="pricelens-assets-")
    with open(os.path.join(folder, "rows.json"), "w", encoding="utf-8") as fh:
        fh.write('{"product_name": "Galaxy", "price": 10.5, "source": "souk.example"}\n{"broken": \n')
    raw = load_raw(spark, os.path.join(folder, "rows.json"), os.path.join(folder, "raw"))
    assert len(raw.columns) == 11 and raw.filter(F.col("price") == 10.5).count() == 1
    for stem in ("prices", "metadata"):
        with open(os.path.join(folder, f"{stem}.csv"), "w", encoding="utf-8") as fh:
            fh.write("product_id,price\nP001,29.99\nP002,49.99\n")
    got = read_csv_assets(spark, folder, "product_id string, price double")
    assert sorted({r.dataset for r in got.collect()}) == ["metadata", "prices"] and got.count() == 4


def test_fill_and_union(spark):
    a = spark.createDataFrame([("x", "", None), ("y", "souk.example", "2026-01-01 00:00:00")],
                              "name string, source string, scraped_at string")
    filled = {r.name: (r.source, str(r.scraped_at)) for r in
              fill_metadata(a, "bazar.example", "2026-04-15 00:00:00").collect()}
    assert filled == {"x": ("bazar.example", "2026-04-15 00:00:00"), "y": ("souk.example", "2026-01-01 00:00:00")}
    b = spark.createDataFrame([("z", "t")], "title string, name string")
    u = union_sources(a, b, b)
    assert u.count() == 4 and "title" in u.columns


def test_merge_update(spark):
    target = spark.createDataFrame([("p1", "a"), ("p2", "b")], "id string, image string")
    upd = spark.createDataFrame([("p1", "new"), ("p9", "x")], "id string, image string")
    assert {r.id: r.image for r in merge_update(target, upd, "id", ["image"]).collect()} == {"p1": "new", "p2": "b"}
    with pytest.raises(ValueError):
        merge_update(target, upd.union(upd), "id", ["image"])


def test_substring_and_length_filters(spark):
    df = spark.createDataFrame([("Villa Sea",), ("villa",), ("PC" * 200,), ("TV",)], "name string")
    assert exclude_substrings(df, ["Villa"], case_sensitive=True).count() == 3
    assert exclude_substrings(df, ["Villa"]).count() == 2
    assert name_length_filter(df).count() == 3 and name_length_filter(df, inverse=True).count() == 1


def test_read_listings_numbers_records_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="pricelens-feed-")
    for name, titles in (("souk_ma.json", ["a", "b", "c"]), ("bazar_ma.json", ["x", "y"])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join('{"name": "%s", "price": "1,00 DH"}' % t for t in titles) + "\n")
    from pricelens.sources.listings import read_listings
    got = sorted((os.path.basename(r.feed_file), r.record_no, r.name)
                 for r in read_listings(spark, folder + "/*.json").collect())
    assert got == [("bazar_ma.json", 0, "x"), ("bazar_ma.json", 1, "y"),
                   ("souk_ma.json", 0, "a"), ("souk_ma.json", 1, "b"), ("souk_ma.json", 2, "c")]
