"""One small made-up series per case, each with a header and interval 1s unless stated.

Together with the scenario tests these cover all 23 issue keys and their near misses.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from bars import B, HEADER, SECOND, bar, spot_path
from landing import data_dir, landed_tables
from tapeaudit.operators import findings, rollups
from tapeaudit.sources.inventory import select_month_range

CASES = {
    "ZEROBYTE": (None, {}),
    "HEADERONLY": ([HEADER], {}),
    "BLANKLINE": ([HEADER, "", bar(B)], {"malformed_row_column_count": 1}),
    "OPENABC": ([HEADER, bar(B, open_time="abc")], {"open_time_parse_error": 1}),
    "CLOSEEMPTY": ([HEADER, bar(B, close_time="")], {"close_time_parse_error": 1}),
    "OPENSMALL": (
        [HEADER, bar(B, open_time=999_999_999)],
        {"open_time_unknown_unit": 1, "open_close_time_unit_mismatch": 1},
    ),
    "CLOSENEG": (
        [HEADER, bar(B, close_time=-5)],
        {"close_time_unknown_unit": 1, "open_close_time_unit_mismatch": 1},
    ),
    "BOTHMS": ([HEADER, bar(B, open_time=1_759_276_800_000, close_time=1_759_276_800_999)], {}),
    "BOTHS": ([HEADER, bar(B, open_time=1_759_276_800, close_time=1_759_276_800)], {}),
    "OPENMS": (
        [HEADER, bar(B, open_time=1_759_276_800_000)],
        {"open_close_time_unit_mismatch": 1, "close_time_mismatch": 1},
    ),
    "CLOSEBEFORE": ([HEADER, bar(B, close_time=B - 1)], {"close_before_open": 1, "close_time_mismatch": 1}),
    "GAP": ([HEADER, bar(B), bar(B + 3 * SECOND)], {"timestamp_step_mismatch": 1, "timestamp_gap": 1}),
    "OVERLAP": ([HEADER, bar(B), bar(B + 400_000)], {"timestamp_step_mismatch": 1, "timestamp_overlap": 1}),
    "DECREASE": ([HEADER, bar(B), bar(B + SECOND), bar(B)], {"timestamp_decrease": 1}),
    "SKIPBAD": (
        [HEADER, bar(B), bar(B, open_time="abc"), bar(B + SECOND)],
        {"open_time_parse_error": 1},
    ),
    "HIGHX": ([HEADER, bar(B, high="x", low=9)], {"ohlc_parse_error": 1}),
    "HIGHLOW": (
        [HEADER, bar(B, high=0.4)],
        {"ohlc_high_below_low": 1, "ohlc_high_inconsistent": 1, "ohlc_low_inconsistent": 1},
    ),
    "HIGHMID": ([HEADER, bar(B, high=1.2)], {"ohlc_high_inconsistent": 1}),
    "LOWMID": ([HEADER, bar(B, low=1.2)], {"ohlc_low_inconsistent": 1}),
    "LOWNAN": ([HEADER, bar(B, low="nan"), bar(B + SECOND, low="-NaN")], {}),
    "VOLEMPTY": ([HEADER, bar(B, volume="")], {"volume_parse_error": 1}),
    "TRADESFLOAT": ([HEADER, bar(B, trades="7.0")], {"trades_parse_error": 1}),
    "QUOTEX": ([HEADER, bar(B, quote_volume="x")], {}),
    "NEGVOL": ([HEADER] + [bar(B + i * SECOND, volume=-1) for i in range(20)], {"negative_volume": 20}),
    "NOHEADER": ([bar(B)], {"missing_or_unexpected_header": 1}),
    "SNAKEHEADER": (
        ["open_time,open,high,low,close,volume,close_time,quote_volume,trades,taker_base,taker_quote,ignore", bar(B)],
        # The other spelling is a data row: twelve fields that fail every parse.
        {
            "missing_or_unexpected_header": 1, "open_time_parse_error": 1, "close_time_parse_error": 1,
            "ohlc_parse_error": 1, "volume_parse_error": 1, "trades_parse_error": 1,
        },
    ),
    "BOMCRLF": (["﻿" + HEADER + "\r", bar(B) + "\r", bar(B + SECOND) + "\r"], {}),
}


def _files():
    files = {}
    for symbol, (lines, _) in CASES.items():
        files[spot_path(f"{symbol}USDT", "1s", f"{symbol}USDT-1s-2025-10.csv")] = lines
    # A monthly series: step checks are off.
    files[spot_path("MONTHLYUSDT", "1mo", "MONTHLYUSDT-1mo-2025-10.csv")] = [HEADER, bar(B), bar(B + 3 * SECOND)]
    return files


def test_every_case_reports_exactly_its_issues(spark):
    kl, ef = landed_tables(spark, _files())
    got: dict[str, dict[str, int]] = {}
    for r in rollups.audit_all_series(kl, ef).collect():
        got.setdefault(r["symbol"][: -len("USDT")], {})[r["issue"]] = r["count"]
    expected = {symbol: issues for symbol, (_, issues) in CASES.items()}
    expected["ZEROBYTE"] = {"empty_file": 1}
    expected["MONTHLY"] = {}
    for symbol, issues in expected.items():
        assert got.get(symbol, {}) == issues, symbol


def test_examples_are_capped_but_counts_are_not(spark):
    kl, ef = landed_tables(spark, _files())
    ex = findings.issue_examples(kl, ef, 15).where("symbol = 'NEGVOLUSDT' AND issue = 'negative_volume'")
    ranks = sorted(r["rank"] for r in ex.collect())
    assert ranks == list(range(1, 16))
    assert sorted(r["row_no"] for r in ex.collect()) == list(range(1, 16))


def test_results_do_not_depend_on_chunk_size(spark):
    kl, ef = landed_tables(spark, _files())
    full = sorted(tuple(r) for r in rollups.audit_all_series(kl, ef).collect())
    tiny = sorted(tuple(r) for r in rollups.audit_all_series(kl, ef, chunk_rows=2).collect())
    assert full == tiny


def test_month_range_selection_by_name(spark):
    names = [
        "BTCUSDT-1s-2025-10-part10.csv",
        "BTCUSDT-1s-2025-10-part2.csv",
        "btcusdt-1s-2025-11.csv",
        "BTCUSDT-1s-2025-10-01.csv",
        "BTCUSDT-1s-2025-12.csv",
        "BTCUSDT-1s-2025-10.csv.tmp",
    ]
    _, ef = landed_tables(spark, {spot_path("BTCUSDT", "1s", n): None for n in names})
    got = select_month_range(ef, "BTCUSDT", "1s", "2025-10", "2025-11").orderBy("rank").collect()
    assert [r["path"].rsplit("/", 1)[1] for r in got] == [
        "BTCUSDT-1s-2025-10-part2.csv",
        "BTCUSDT-1s-2025-10-part10.csv",
        "btcusdt-1s-2025-11.csv",
    ]


def test_ledger_holds_the_findings_of_single_days(spark):
    """Files of one day add findings about single records, and leave the order of the series alone."""
    month, day = spot_path("DAILY", "1s", "DAILY-1s-2025-10.csv"), spot_path("DAILY", "1s", "DAILY-1s-2025-10-01.csv")
    kl, ef = landed_tables(spark, {
        month: [HEADER, bar(B), bar(B + SECOND, volume=-1)],
        day: [bar(B + 9 * SECOND, volume=-1), "1,2", bar(B, high="x")],
        spot_path("ONLYDAYS", "1s", "ONLYDAYS-1s-2025-10-01.csv"): [bar(B, trades=-1)],
    })
    ledger = sorted((r.file_path, r.row_no, r.issue) for r in findings.issue_ledger(kl, ef).collect())
    only = spot_path("ONLYDAYS", "1s", "ONLYDAYS-1s-2025-10-01.csv")
    assert ledger == sorted([(month, 2, "negative_volume"), (day, 1, "negative_volume"), (day, 3, "ohlc_parse_error"), (only, 1, "negative_trade_count")])
    counts = {(r.symbol, r.issue): (r["count"], r.pct) for r in rollups.issue_counts(kl, ef).collect()}
    assert counts == {("DAILY", "negative_volume"): (2, 100.0), ("DAILY", "ohlc_parse_error"): (1, 50.0), ("ONLYDAYS", "negative_trade_count"): (1, 100.0)}
    assert {(r.symbol, r.unit): r["count"] for r in rollups.timestamp_units(kl).collect()} == {("DAILY", "us"): 8, ("ONLYDAYS", "us"): 2}
    assert {r.symbol: r.bars for r in rollups.series_coverage(kl).collect()} == {"DAILY": 4, "ONLYDAYS": 1}


def test_ledger_is_the_union_of_the_single_checks(spark):
    folder = f"{data_dir()}/sf0.1"
    kl, ef = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("kline_lines", "extracted_files"))
    single = findings.file_issues(kl, ef).select(F.col("path").alias("file_path"), "row_no", "issue")
    for check in (findings.time_parse_issues, findings.sequence_issues, findings.close_time_issues, findings.price_issues, findings.volume_trade_issues):
        single = single.unionByName(check(kl).select("file_path", "row_no", "issue"))
    single = single.unionByName(findings.unit_mismatch_issues(kl).select("file_path", "row_no", F.lit("open_close_time_unit_mismatch").alias("issue")))
    ledger = findings.issue_ledger(kl, ef).select("file_path", "row_no", "issue")
    assert ledger.exceptAll(single).count() == 0 and single.exceptAll(ledger).count() == 0
