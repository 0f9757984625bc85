"""Promotions and indicators against plain versions over made-up observations and the odd tables."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest

from pricelens.operators.kpis import price_kpis
from pricelens.operators.prepare import is_valid, price_history
from pricelens.operators.promotions import promotion_periods
from pricelens.plans.inputs import Inputs
from pricelens.schemas import STAGED

START = dt.datetime(2026, 1, 5)


def _observations(rows):
    """(product, minutes, price, old price) as staged rows."""
    return [(product, product, price, old, None, None, "MAD", "", "souk.example", START + dt.timedelta(minutes=minutes), None, None)
            for product, minutes, price, old in rows]


def _plain_promotions(rows) -> set:
    found = set()
    for product, group in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        instants = [(at, [r for r in same if r[3] and r[3] > r[2]]) for at, same in itertools.groupby(group, key=lambda r: r[1])]
        for i, (at, promoted) in enumerate(instants):
            if promoted and (i == 0 or not instants[i - 1][1]):
                run = list(itertools.takewhile(lambda instant: instant[1], instants[i:]))
                after = instants[i + len(run)][0] if i + len(run) < len(instants) else None
                offers = [r for _, of_instant in run for r in of_instant]
                found.add((product, at, run[-1][0], after, len(run), min(r[2] for r in offers),
                           round(max(100 * (r[3] - r[2]) / r[3] for r in offers), 9)))
    return found


def _minutes(at):
    return None if at is None else int((at - START).total_seconds() // 60)


def test_promotions_equal_a_plain_walk(spark):
    random.seed(3)
    rows = [("example", i, 10.0, 12.0 if promoted else None) for i, promoted in enumerate([True, True, False, True])]
    rows += [("long", 20 * i, 5.0, 6.0 if i not in (40, 41) else 5.0) for i in range(200)]
    for product in "abcdef":
        on = False
        for _ in range(150):
            on = on if random.random() < 0.9 else not on
            price = float(random.randrange(50, 100))
            rows.append((product, random.randrange(3000), price, price + random.randrange(1, 9) if on else random.choice([None, price, price - 1])))
    rows += rows[::7]
    found = {(r.product_id, _minutes(r.started_at), _minutes(r.last_seen_at), _minutes(r.ended_at), r.instants, r.lowest_price,
              round(r.max_discount_pct, 9)) for r in promotion_periods(spark.createDataFrame(_observations(rows), STAGED)).collect()}
    assert found == _plain_promotions(rows)
    assert {row[1:5] for row in found if row[0] == "example"} == {(0, 1, 2, 2), (3, 3, None, 1)}
    assert {row[1:5] for row in found if row[0] == "long"} == {(0, 780, 800, 40), (840, 3980, None, 158)}


def _plain_kpis(rows: pd.DataFrame, grain: str, end: dt.date, source, category) -> tuple:
    first = {"day": end, "7d": end - dt.timedelta(6), "30d": end - dt.timedelta(29), "month": end.replace(day=1)}[grain]
    same_source = rows.source.isna() if source is None else rows.source == source
    period = rows[same_source & (rows.category == category) & (rows.date >= first) & (rows.date <= end)]
    kept = period[(period.price > 0) & period.name.notna()]
    prices = kept.price.to_numpy()
    if not len(prices):
        return len(period), 100.0, None, None, None, 0
    low, high = np.quantile(prices, [0.25, 0.75])
    off = kept[kept.old_price > kept.price]
    return (len(period), 100 * (1 - len(kept) / len(period)), prices.mean(), prices.std(ddof=1) / prices.mean() if len(prices) > 1 else None,
            ((off.old_price - off.price) / off.old_price).mean() if len(off) else None,
            int(((prices < low - 1.5 * (high - low)) | (prices > high + 1.5 * (high - low))).sum()))


def test_kpis_equal_a_direct_computation(spark, odd):
    staged = Inputs(spark, odd).staged.cache()
    rows = staged.filter("scraped_at is not null").selectExpr("source", "category", "to_date(scraped_at) date", "price", "old_price", "name").toPandas()
    found = price_kpis(staged, is_valid()).collect()
    keys = {(r.grain, r.period_end, r.source, r.category) for r in found}
    days = {(None if pd.isna(r.source) else r.source, r.category, r.date) for r in rows.itertuples()}
    assert len(keys) == len(found) and {key for key in keys if key[0] != "month"} == {
        (grain, date, source, category) for source, category, date in days for grain in ("day", "7d", "30d")}
    random.seed(1)
    for row in random.sample(found, 400) + [r for r in found if r.source is None][:20]:
        expected = _plain_kpis(rows, *row[:4])
        for value, plain in zip(row[4:], expected):
            assert (value is None) == (plain is None) and (value is None or value == pytest.approx(plain, rel=1e-9, abs=1e-9)), (row, expected)
    assert sum(r.observations for r in found if r.grain == "month") == len(rows)
    assert price_history(staged).count() > 0
