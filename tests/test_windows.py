"""Window-shaped operators: latest row, previous row, velocity and the marts' examples."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pricelens.operators import marts
from pricelens.operators.common import ordered_position, previous_row
from pricelens.operators.prepare import latest_prices

STAGED = ("product_id string, name string, price double, old_price double, discount_pct double, "
          "rating double, currency string, category string, source string, scraped_at timestamp, "
          "image_url string, url string")


def ts(h, m=0):
    return dt.datetime(2026, 1, 5, h, m)


def row(pid, price, when, url="u", name="Galaxy", source="souk.example", category="Informatique"):
    return (pid, name, price, None, None, None, "MAD", category, source, when, None, url)


def test_latest_prices_prefers_newest_valid(spark):
    # The invalid 10:00 row (price 0) never reaches the history.
    rows = [row("a", 100.0, ts(8)), row("a", 90.0, ts(9))]
    out = latest_prices(spark.createDataFrame(rows, STAGED)).collect()
    assert [(r.price, r.scraped_at) for r in out] == [(90.0, ts(9))]


def test_latest_prices_ties_and_nulls(spark):
    rows = [row("a", 90.0, ts(9), url="b"), row("a", 80.0, ts(9), url="a"), row("a", 70.0, None, url="0"),
            row("b", 5.0, None, url=None), row("b", 4.0, None, url="z")]
    df = spark.createDataFrame(rows, STAGED)
    got = {r.product_id: (r.price, r.url) for r in latest_prices(df).collect()}
    assert got == {"a": (80.0, "a"), "b": (4.0, "z")}
    # Running it again on its own output changes nothing.
    once = latest_prices(df)
    assert latest_prices(once).exceptAll(once).count() == 0


def test_previous_row_matches_lag(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = rnd.choice(["k1", "k2", None])
        when = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 600))
        rows.append((key, when, rnd.choice(["a", "b", None]), float(rnd.randrange(1, 50)), i))
    df = spark.createDataFrame(rows, "k string, t timestamp, url string, price double, id int")
    # Buckets of ten minutes force many bucket boundaries.
    got = previous_row(df, ["k"], "t", ["url", "price", "id"], ["price", "t"], bucket_micros=600_000_000)
    w = Window.partitionBy("k").orderBy(F.col("t"), F.col("url").asc_nulls_last(),
                                        F.col("price").asc_nulls_last(), F.col("id"))
    want = df.select("*", F.lag("price").over(w).alias("prev_price"), F.lag("t").over(w).alias("prev_t"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_retailer_comparison_examples(spark):
    rows = [row(f"p{i}", p, ts(8)) for i, p in enumerate([10.0, 10.0, 10.0, 40.0])]
    df = spark.createDataFrame(rows, STAGED)
    written = sorted((r.price, r.volume, r.median_price) for r in marts.retailer_comparison(df).collect())
    assert written == [(10.0, 3, 25.0), (40.0, 1, 25.0)]
    g = marts.retailer_comparison_by_group(df).first()
    assert (g.volume, g.avg_price, g.median_price) == (4, 17.5, 10.0)


def test_volatility_single_row(spark):
    v = marts.volatility(spark.createDataFrame([row("a", 10.0, ts(8))], STAGED)).first()
    assert v.price_stddev is None and v.volatility_index is None and v.price_range == 0.0


def test_ordered_position_matches_global_rank(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randrange(5)}", rnd.randrange(0, 2000)) for _ in range(800)]
    rows = list({r: None for r in rows})
    df = spark.createDataFrame(rows, "file string, rec long")
    got = {(r.file, r.rec): r.position for r in ordered_position(df, "file", "rec", block=64).collect()}
    want = {key: i for i, key in enumerate(sorted(rows))}
    assert got == want


def test_ordered_position_within_file(spark):
    rows = [("f1", 5), ("f1", 9), ("f2", 1), ("f1", 1 << 34), ("f2", 3 << 33)]
    df = spark.createDataFrame(rows, "file string, rec long")
    got = {(r.file, r.rec): r.position for r in ordered_position(df, "file", "rec", block=1 << 33,
                                                                 within_file=True).collect()}
    assert got == {("f1", 5): 0, ("f1", 9): 1, ("f1", 1 << 34): 2, ("f2", 1): 0, ("f2", 3 << 33): 1}
