"""Streaming alerts and the daily monitor over made-up arrivals, however these are split into batches."""

import datetime as dt
import random
import statistics

import pytest

from pricelens.schemas import PRICE_OBSERVATIONS
from pricelens.streaming import alerts, monitor, state

START = dt.datetime(2026, 1, 5)


def _arrivals():
    """Observations in the order of loading, with late, tied, repeated and invalid ones."""
    random.seed(8)
    rows = []
    for i in range(700):
        loaded = START + dt.timedelta(minutes=7 * (i // 2))
        scraped = loaded - dt.timedelta(minutes=random.choice([0, 5, 5, 60, 3000]))
        price = random.choice([None, 0.0, -1.0, float("nan"), *[float(p) for p in range(80, 130, 5)] * 3])
        name, source = random.choice("abcHHHHHH"), random.choice(["souk.example", None])
        rows.append([name, price, None, None, None, "MAD", None, None, source, f"u{i % 5}", scraped if i % 50 else None, loaded])
        if i % 6 == 0:
            rows.append([*rows[random.randrange(len(rows))][:-1], loaded])
    return rows


def _land(spark, rows, sizes, landing, run):
    """Land and process the rows in batches of the given sizes; the stream is started anew for each."""
    start = 0
    for i, size in enumerate(sizes):
        spark.createDataFrame(rows[start:start + size], PRICE_OBSERVATIONS).coalesce(1).write.parquet(f"{landing}/{i:03d}")
        start += size
        run()


def _usable(price):
    return price is not None and price > 0


def _plain_alerts(rows):
    state, found = {}, []
    for name, price, *_, source, url, scraped, _ in sorted(rows, key=lambda r: (r[-1], r[-2] or START, r[-3], r[1] or 0)):
        if scraped is None or not _usable(price):
            continue
        last = state.get((name, source))
        if last and scraped <= last[1]:
            continue
        if last and abs(100 * (price - last[0]) / last[0]) > 10:
            found.append((name, source or "", scraped, price, *last))
        state[name, source] = price, scraped
    return sorted(found)


@pytest.mark.parametrize("sizes", [(2000,), (100, 1, 300, 50, 2000)])
def test_alerts_equal_a_plain_walk_over_arrivals(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(state, "FULL_EVERY", 2)
    rows = sorted(_arrivals(), key=lambda r: r[-1])
    # Batches end between loads, as files do.
    cuts, start, at = [], 0, 0
    for size in sizes:
        at = min(at + size, len(rows))
        while 0 < at < len(rows) and rows[at][-1] == rows[at - 1][-1]:
            at += 1
        cuts.append(at - start)
        start = at
    _land(spark, rows, [cut for cut in cuts if cut], tmp_path / "landing",
          lambda: alerts.run_alerts(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/state"))
    found = sorted((r.name, r.source or "", r.scraped_at, r.price, r.previous_price, r.previous_at)
                   for r in alerts.read_alerts(spark, f"{tmp_path}/out").collect())
    assert found == _plain_alerts(rows) and len(found) > 50


def _plain_monitor(rows):
    days = {}
    for *row, _ in rows:
        if row[-1] is not None:
            key = tuple("NaN" if v != v else v for v in row)
            days.setdefault((row[8], row[-1].date()), []).append((key, row[1]))
    found = {}
    for day, seen in days.items():
        prices = [price for price in dict(seen).values()]
        valid = [p for p in prices if _usable(p)]
        mean = statistics.fmean(valid) if valid else None
        found[day] = (len(prices), len(seen) - len(prices), 100 * (1 - len(valid) / len(prices)), mean,
                      statistics.stdev(valid) / mean if len(valid) > 1 else None)
    return found


@pytest.mark.parametrize("sizes", [(2000,), (3, 400, 2000)])
def test_monitor_is_the_same_however_arrivals_are_split(spark, tmp_path, sizes):
    rows = _arrivals()
    _land(spark, rows, sizes, tmp_path / "landing",
          lambda: monitor.run_monitor(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out", f"{tmp_path}/state"))
    found = {(r.source, r.date): tuple(r)[2:] for r in monitor.read_monitor(spark, f"{tmp_path}/out").collect()}
    expected = _plain_monitor(rows)
    assert set(found) == set(expected) and sum(row[1] for row in found.values()) > 50
    for day, row in found.items():
        assert row[:2] == expected[day][:2] and [v is None for v in row] == [v is None for v in expected[day]], day
        assert [v for v in row[2:] if v is not None] == pytest.approx([v for v in expected[day][2:] if v is not None], abs=1e-9)
