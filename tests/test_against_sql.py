"""Each query against its reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_over
from landing import data_dir
from tapeaudit import catalog
from tapeaudit.operators import archive_sql, audit_sql, bar_table_sql, series_checks_sql, trade_checks_sql, trade_sql
from tapeaudit.plans import combine_sql
from tapeaudit.sources import selection_sql

TABLES = ["kline_lines", "trade_lines", "extracted_files", "archive_blobs", "exchange_info", "download_requests", "replacement_log", "mirror_archives", "exchange_info_feed", "bar_editions", "trade_tape"]

PAIRS = [
    (catalog.scan_bars, audit_sql.SCAN_BARS_SQL),
    (catalog.type_integers, audit_sql.TYPE_INTEGERS_SQL),
    (catalog.type_floats, audit_sql.TYPE_FLOATS_SQL),
    (catalog.normalize_epochs, audit_sql.NORMALIZE_EPOCHS_SQL),
    (catalog.open_time_deltas, audit_sql.OPEN_TIME_DELTAS_SQL),
    (catalog.attach_step, audit_sql.ATTACH_STEP_SQL),
    (catalog.file_issues, audit_sql.FILE_ISSUES_SQL),
    (catalog.time_parse_issues, audit_sql.TIME_PARSE_ISSUES_SQL),
    (catalog.sequence_issues, audit_sql.SEQUENCE_ISSUES_SQL),
    (catalog.unit_mismatch_issues, audit_sql.UNIT_MISMATCH_ISSUES_SQL),
    (catalog.close_time_issues, audit_sql.CLOSE_TIME_ISSUES_SQL),
    (catalog.price_issues, audit_sql.PRICE_ISSUES_SQL),
    (catalog.volume_trade_issues, audit_sql.VOLUME_TRADE_ISSUES_SQL),
    (catalog.issue_ledger, audit_sql.ISSUE_LEDGER_SQL),
    (catalog.issue_examples, audit_sql.ISSUE_EXAMPLES_SQL),
    (catalog.run_stats, audit_sql.RUN_STATS_SQL),
    (catalog.audit_all_series, audit_sql.AUDIT_ALL_SERIES_SQL),
    (catalog.issue_counts, audit_sql.ISSUE_COUNTS_SQL),
    (catalog.audit_by_segment, audit_sql.AUDIT_BY_SEGMENT_SQL),
    (catalog.timestamp_units, audit_sql.TIMESTAMP_UNITS_SQL),
    (catalog.series_gaps, audit_sql.SERIES_GAPS_SQL),
    (catalog.series_coverage, audit_sql.SERIES_COVERAGE_SQL),
    (catalog.extracted_file_inventory, audit_sql.EXTRACTED_FILE_INVENTORY_SQL),
    (catalog.verify_checksums, archive_sql.VERIFY_CHECKSUMS_SQL),
    (catalog.checksum_summary, archive_sql.CHECKSUM_SUMMARY_SQL),
    (catalog.replaced_archives, archive_sql.REPLACED_ARCHIVES_SQL),
    (catalog.symbol_universe, archive_sql.SYMBOL_UNIVERSE_SQL),
    (catalog.exchange_info_changes, archive_sql.EXCHANGE_INFO_CHANGES_SQL),
    (catalog.manifest_monthly, archive_sql.MANIFEST_MONTHLY_SQL),
    (catalog.manifest_daily, archive_sql.MANIFEST_DAILY_SQL),
    (catalog.manifest_plan, archive_sql.MANIFEST_PLAN_SQL),
    (catalog.archive_locations, archive_sql.ARCHIVE_LOCATIONS_SQL),
    (catalog.pending_archives, archive_sql.PENDING_ARCHIVES_SQL),
    (catalog.load_trades, trade_sql.LOAD_TRADES_SQL),
    (catalog.load_agg_trades, trade_sql.LOAD_AGG_TRADES_SQL),
    (catalog.trade_id_gaps, trade_sql.TRADE_ID_GAPS_SQL),
    (catalog.agg_trade_consistency, trade_sql.AGG_TRADE_CONSISTENCY_SQL),
    (catalog.trade_volume_by_bar, trade_sql.TRADE_VOLUME_BY_BAR_SQL),
    (catalog.load_futures_bars, trade_sql.LOAD_FUTURES_BARS_SQL),
    (catalog.clean_bars, bar_table_sql.CLEAN_BARS_SQL),
    (catalog.resample_bars, bar_table_sql.DAILY_BARS_SQL),
    (catalog.bars_vs_trades, bar_table_sql.BARS_VS_TRADES_SQL),
    (catalog.backfill_plan, bar_table_sql.BACKFILL_PLAN_SQL),
    (catalog.refresh_archives, bar_table_sql.REFRESH_ARCHIVES_SQL),
    (catalog.archive_destinations, bar_table_sql.ARCHIVE_DESTINATIONS_SQL),
    (catalog.symbol_status_history, bar_table_sql.SYMBOL_STATUS_HISTORY_SQL),
    (catalog.exchange_outages, series_checks_sql.EXCHANGE_OUTAGES_SQL),
    (catalog.price_spikes, series_checks_sql.PRICE_SPIKES_SQL),
    (catalog.monthly_vs_daily_archives, series_checks_sql.MONTHLY_VS_DAILY_SQL),
    (catalog.misfiled_series, series_checks_sql.MISFILED_SERIES_SQL),
    (catalog.gaps_while_trading, series_checks_sql.GAPS_WHILE_TRADING_SQL),
    (catalog.symbol_correlations, series_checks_sql.SYMBOL_CORRELATIONS_SQL),
    (catalog.agg_trades_vs_trades, trade_checks_sql.AGG_TRADES_VS_TRADES_SQL),
    (catalog.spot_futures_basis, trade_checks_sql.SPOT_FUTURES_BASIS_SQL),
    (catalog.volume_bars, trade_checks_sql.VOLUME_BARS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_sql(spark, folder, query, sql):
    con = duckdb_over(folder, TABLES)
    ok, message = compare(query(spark, folder), con, sql)
    assert ok, message


SERIES_PAIRS = [
    (catalog.combine_and_audit, combine_sql.COMBINED_ROWS_SQL),
    (catalog.select_columns, combine_sql.KEEP_OPEN_TIME_AND_OPEN_SQL),
    (catalog.rename_columns, combine_sql.RENAMED_OPEN_TIME_SQL),
    (catalog.to_utc, combine_sql.UTC_OPEN_TIME_SQL),
    (catalog.typed_bars, combine_sql.TYPED_BARS_SQL),
    (catalog.write_csv, combine_sql.CSV_TEXT_SQL),
    (catalog.write_parquet, combine_sql.UTC_OPEN_TIME_SQL),
    (catalog.select_month_range, selection_sql.SELECT_MONTH_RANGE_SQL),
    (catalog.concat_bars, selection_sql.CONCAT_BARS_SQL),
]


@pytest.mark.parametrize("query,sql", SERIES_PAIRS, ids=[q.__name__ for q, _ in SERIES_PAIRS])
def test_series_query_matches_sql(spark, folder, query, sql):
    con = duckdb_over(folder, TABLES)
    ok, message = compare(query(spark, folder), con, sql)
    assert ok, message
