"""Forecasts that don't see the future, and loading of crawl files with gaps. Rows and files are made up for the tests."""

import datetime as dt
import json
import random
import statistics

from pricelens.operators.forecast import daily_prices, forecast_errors, price_forecast

START = dt.datetime(2026, 1, 5)


def _prices(seed=1):
    random.seed(seed)
    return [(f"p{i % 9}", random.choice([100.0, 101.0, 80.0, 10_000.0]), START + dt.timedelta(hours=random.randrange(60 * 24))) for i in range(1500)]


def _forecast(spark, rows):
    history = spark.createDataFrame(rows, "product_id string, price double, scraped_at timestamp")
    return price_forecast(daily_prices(history))


def test_forecasts_cover_each_fold_and_use_no_later_price(spark):
    rows = [*_prices(), ("new", 5.0, START + dt.timedelta(days=58)), ("end", 5.0, START + dt.timedelta(days=59))]
    found = {(r.fold, r.product_id, r.date): r for r in _forecast(spark, rows).collect()}
    last, expected = (START + dt.timedelta(days=59)).date(), {}
    for product, price, at in rows:
        fold = (last - at.date()).days // 7 + 1
        first = last - dt.timedelta(days=7 * fold - 1)
        if fold <= 4 and any(p == product and t.date() < first for p, _, t in rows):
            expected.setdefault((fold, product, at.date()), []).append(price)
    assert {key: r.actual for key, r in found.items()} == {key: statistics.median(prices) for key, prices in expected.items()}

    from_fold_2 = last - dt.timedelta(days=13)
    changed = [(product, price * 3 if at.date() >= from_fold_2 else price, at) for product, price, at in rows]
    later = {(r.fold, r.product_id, r.date): r for r in _forecast(spark, changed).collect()}
    assert all(later[key].forecast == r.forecast > 0 for key, r in found.items() if key[0] >= 2)
    assert any(later[key].forecast != r.forecast for key, r in found.items() if key[0] == 1)


def test_forecast_of_a_steady_price_ignores_one_wrong_day(spark):
    days = [100.0] * 40
    days[32] = 9_900.0
    rows = [("a", price, START + dt.timedelta(days=i)) for i, price in enumerate(days)]
    forecasts = _forecast(spark, rows)
    assert {r.forecast for r in forecasts.collect()} == {100.0}
    errors = {r.fold: r for r in forecast_errors(forecasts).collect()}
    assert errors[1].mae == 0 and errors[2].n == 7 and errors[2].mae == 1400
    assert _forecast(spark, []) .count() == 0
