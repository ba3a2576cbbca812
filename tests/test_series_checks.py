"""Bars and trades held against each other, on made-up rows that cross many slices of time."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations
from statistics import correlation, median

import pytest

from tapeaudit.operators import correlations, series_checks, trading_gaps

BARS = "market string, dataset string, symbol string, interval string, open_us long, high double, low double, close double"
MINUTE = 60_000_000


def series(spark, symbol, minutes, interval="1m", dataset="klines", market="spot"):
    return [(market, dataset, symbol, interval, int(m * MINUTE), 2.0, 1.0, 1.5) for m in minutes]


def test_outages_need_two_series_and_the_share(spark):
    every = set(range(60))
    rows = series(spark, "A", every - set(range(10, 20)) - {40}) + series(spark, "B", every - set(range(12, 25)) - {41})
    rows += series(spark, "C", every - {40, 41}) + series(spark, "D", every)
    rows += series(spark, "E", [5], "1mo") + series(spark, "F", [0, 59], dataset="markPriceKlines") + series(spark, "A", [0, 30], market="um")
    bars = spark.createDataFrame(rows, BARS)
    found = [(r.market, r.start_us / MINUTE, r.end_us / MINUTE, r.stopped) for r in series_checks.exchange_outages(bars).collect()]
    # At minute 40 A and C stand still, at 41 B and C: one span without a break.
    assert sorted(found) == [("spot", 12, 20, 2), ("spot", 40, 42, 2)]
    assert series_checks.exchange_outages(bars, share=0.6).count() == 0
    assert series_checks.exchange_outages(bars.limit(0)).count() == 0


def test_outages_equal_a_minute_by_minute_count(spark):
    rng = random.Random(3)
    held = {name: sorted(m for m in range(rng.randrange(30), 200 - rng.randrange(30)) if rng.random() > 0.4) for name in "ABCDE"}
    rows = [row for name, minutes in held.items() for row in series(spark, name, minutes)]
    down = {}
    for m in range(200):
        running = [name for name, minutes in held.items() if minutes[0] <= m <= minutes[-1]]
        stopped = sum(m not in held[name] for name in running)
        if stopped >= 2 and stopped >= 0.5 * len(running):
            down[m] = stopped
    starts = [m for m in down if m - 1 not in down]
    expected = []
    for start in starts:
        end = next(m for m in range(start, 201) if m not in down)
        expected.append((start, end, max(down[m] for m in range(start, end))))
    found = series_checks.exchange_outages(spark.createDataFrame(rows, BARS)).collect()
    assert sorted((r.start_us // MINUTE, r.end_us // MINUTE, r.stopped) for r in found) == expected


def test_spikes_equal_a_plain_median_of_the_neighbours(spark):
    rng = random.Random(5)
    minutes = sorted(rng.sample(range(3000), 120))
    closes = [rng.choice([10, 10, 10.5, 11, 30, -10]) for _ in minutes]
    rows = [("spot", "klines", "A", "1m", m * MINUTE, c + 0.5, c - 0.5, float(c)) for m, c in zip(minutes, closes)]
    rows += [("spot", "klines", "LONE", "1m", 0, 9.0, 1.0, 5.0)]
    expected = {}
    for i, (m, c) in enumerate(zip(minutes, closes)):
        typical = median(closes[max(0, i - 5) : i] + closes[i + 1 : i + 6])
        if c + 0.5 > typical + 0.1 * abs(typical) or c - 0.5 < typical - 0.1 * abs(typical):
            expected[m] = typical
    found = series_checks.price_spikes(spark.createDataFrame(rows, BARS)).collect()
    assert {r.open_us // MINUTE: r.typical for r in found} == expected


TRADES = "market string, symbol string, file_path string, line_no long, trade_id long, price double, qty double, time_us long"
AGGREGATES = "market string, symbol string, file_path string, line_no long, agg_id long, first_trade_id long, last_trade_id long, qty double"


def test_correlations_equal_a_pair_by_pair_count(spark):
    """E grows by a tenth at each of its bars that has one before it; F's price never changes."""
    rng = random.Random(5)
    closes = {name: {m: rng.uniform(1, 2) for m in range(90) if rng.random() > 0.2} for name in "ABCD"}
    closes["E"] = {m: 10.0 + m % 3 for m in range(90) if m % 3 < 2}
    closes["F"] = dict.fromkeys(range(90), 4.0)
    closes["A"][40] = 0.0
    rows = [("spot", "klines", name, "1m", m * MINUTE, 0.0, 0.0, close) for name, prices in closes.items() for m, close in prices.items()]
    rows += series(spark, "A", range(90), market="um") + series(spark, "B", range(90), dataset="markPriceKlines", market="um")
    found = {(r.symbol_a, r.symbol_b): (r.returns, r.correlation) for r in correlations.symbol_correlations(spark.createDataFrame(rows, BARS), 20).collect()}

    changes = {name: {m: prices[m] / prices[m - 1] - 1 for m in prices if prices.get(m - 1)} for name, prices in closes.items()}
    expected = {}
    for a, b in combinations("ABCDEF", 2):
        common = sorted(changes[a].keys() & changes[b].keys())
        sides = [[changes[name][m] for m in common] for name in (a, b)]
        if len(common) >= 20:
            expected[a, b] = (len(common), None if any(len(set(side)) == 1 for side in sides) else pytest.approx(correlation(*sides)))
    assert found == expected and ("E", "F") in found


def test_missing_bars_by_trading_status(spark):
    """Ten bars are missing from minute 10 on; the symbol is halted from 12, delisted at 15 and listed again at 18."""
    def at(minute: float) -> datetime:
        return datetime(1970, 1, 1, 0, int(minute), int(minute % 1 * 60))

    gap = [("spot", "klines", symbol, "1m", "file", row, 10 * MINUTE, 20 * MINUTE, n) for row, (symbol, n) in enumerate([("a", 10), ("B", 10), ("A", 0)])]
    gap += [("um", "klines", "A", "1m", "file", 9, 10 * MINUTE, 20 * MINUTE, 10)]
    gaps = spark.createDataFrame(gap, "market string, dataset string, symbol string, interval string, file_path string, row_no long, gap_start_us long, gap_end_us long, missing long")
    runs = [("spot", "A", "TRADING", at(10.5), at(12)), ("spot", "A", None, at(12), at(15)), ("spot", "A", "TRADING", at(18), None), ("spot", "b", "TRADING", at(0), None)]
    history = spark.createDataFrame(runs, "market string, symbol string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    documents = spark.createDataFrame([("spot", at(10.5)), ("spot", at(12))], "market string, fetched_at timestamp_ntz")
    counts = {r.row_no: tuple(r[name] for name in trading_gaps.COUNTS) for r in trading_gaps.gaps_while_trading(gaps, history, documents).collect()}
    assert counts == {0: (3, 3, 3, 1), 1: (0, 0, 9, 1), 9: (0, 0, 0, 10)}
