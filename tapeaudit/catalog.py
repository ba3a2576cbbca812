"""Named queries over a folder of landed archive tables.

Each function takes a SparkSession and the folder holding the tables
(``kline_lines.parquet``, ``extracted_files.parquet`` and so on) and returns a
DataFrame; jobs that write files put them under the session's shared checkpoint
folder. Defaults describe one sensible run; the underlying operators take every
parameter explicitly.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.operators import backfill, bar_table, checksums, correlations, findings, manifest, rollups, series_checks, trade_checks, trading_gaps
from tapeaudit.operators import trades as trade_ops
from tapeaudit.operators import volume_bars as volumes
from tapeaudit.operators.columns import project_typed
from tapeaudit.operators.sequence import number_in_order
from tapeaudit.plans import archive_bars
from tapeaudit.plans import bar_table as bar_table_jobs
from tapeaudit.plans import corrections, deliveries
from tapeaudit.plans import extract as extract_job
from tapeaudit.plans import incremental
from tapeaudit.plans import loads
from tapeaudit.plans import refresh
from tapeaudit.plans import verify as verify_job
from tapeaudit.plans.combine import (
    ARRIVAL,
    DEFAULT_MONTHS,
    DEFAULT_SERIES,
    CombineConfig,
    audit_series,
    month_range_filter,
    series_directory,
    validate,
)
from tapeaudit.plans.combine import combine_and_audit as run_combine
from tapeaudit.session import prepare, scratch_path, table
from tapeaudit.sinks.files import read_csv_output, read_ordered_parquet
from tapeaudit.sources import archives, exchange_info, inventory, lines, trades


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [table(spark, folder, n) for n in names]


def default_config(**overrides) -> CombineConfig:
    base = dict(DEFAULT_SERIES, start=DEFAULT_MONTHS[0], end=DEFAULT_MONTHS[1])
    base.update(overrides)
    return CombineConfig(**base)


# --- scans and inventory -------------------------------------------------------

def scan_bars(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return lines.scan_bars(kl)


def extracted_file_inventory(spark, folder):
    ef, kl = _tables(spark, folder, "extracted_files", "kline_lines")
    return inventory.extracted_file_inventory(ef, kl)


def select_month_range(spark, folder, symbol=None, interval=None, start=None, end=None):
    (ef,) = _tables(spark, folder, "extracted_files")
    return inventory.select_month_range(
        ef,
        symbol or DEFAULT_SERIES["symbol"],
        interval or DEFAULT_SERIES["interval"],
        start or DEFAULT_MONTHS[0],
        end or DEFAULT_MONTHS[1],
    )


def concat_bars(spark, folder, symbol=None, interval=None, start=None, end=None):
    """Well-formed records of the selected files as one numbered stream in arrival order."""
    (kl,) = _tables(spark, folder, "kline_lines")
    symbol = symbol or DEFAULT_SERIES["symbol"]
    interval = interval or DEFAULT_SERIES["interval"]
    start, end = start or DEFAULT_MONTHS[0], end or DEFAULT_MONTHS[1]
    # File selection is by name only, so it is a predicate on the line table's path.
    flt = inventory.name_in_month_range(F.col("file_path"), symbol, interval, start, end)
    recs = lines.bar_records(kl, path_filter=flt).where(~F.col("malformed"))
    numbered = number_in_order(recs, ["year", "month", "part", "file_name", "file_path"], "line_no", "seq")
    return numbered.select("seq", "file_name", "row_no", "fields")


# --- typing and per-check findings ---------------------------------------------

def type_integers(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.type_integers(kl)


def type_floats(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.type_floats(kl)


def normalize_epochs(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.normalize_epochs(kl)


def attach_step(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.attach_step(kl)


def open_time_deltas(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.open_time_deltas(kl)


def file_issues(spark, folder):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return findings.file_issues(kl, ef)


def time_parse_issues(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.time_parse_issues(kl)


def sequence_issues(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.sequence_issues(kl)


def unit_mismatch_issues(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.unit_mismatch_issues(kl)


def close_time_issues(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.close_time_issues(kl)


def price_issues(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.price_issues(kl)


def volume_trade_issues(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.volume_trade_issues(kl)


def issue_ledger(spark, folder):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return findings.issue_ledger(kl, ef)


def issue_examples(spark, folder, n: int = 15):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return findings.issue_examples(kl, ef, n)


# --- rollups -------------------------------------------------------------------

def run_stats(spark, folder):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return rollups.run_stats(kl, ef)


def issue_counts(spark, folder):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return rollups.issue_counts(kl, ef)


def audit_all_series(spark, folder):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return rollups.audit_all_series(kl, ef)


def audit_by_segment(spark, folder):
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    return rollups.audit_by_segment(kl, ef)


def timestamp_units(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return rollups.timestamp_units(kl)


def series_gaps(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return rollups.series_gaps(kl)


def series_coverage(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return rollups.series_coverage(kl)


# --- one series: projection, combine, sinks -------------------------------------

def _projected(spark, folder, config: CombineConfig) -> DataFrame:
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    spec, _, _ = validate(config, ef)
    annotated, _ = audit_series(kl, ef, config)
    return project_typed(annotated.where(~F.col("malformed")), spec)


def select_columns(spark, folder, keep=None, drop=None):
    """Combined bars with the columns kept, or without those dropped; open time and open if neither is given."""
    if keep is None and drop is None:
        keep = ["Open time", "Open"]
    return _projected(spark, folder, default_config(keep=keep, drop=drop))


def rename_columns(spark, folder, renames=None):
    renames = renames or {"Open time": "Datetime"}
    return _projected(spark, folder, default_config(keep=["Open time", "Open"], renames=renames))


def to_utc(spark, folder, utc_columns=("Datetime",)):
    return _projected(
        spark, folder,
        default_config(keep=["Open time", "Open"], renames={"Open time": "Datetime"}, utc_columns=list(utc_columns)),
    )


def typed_bars(spark, folder):
    return _projected(spark, folder, default_config())


def combine_and_audit(spark, folder, config: CombineConfig | None = None):
    """Run the combine job (writes Parquet output and a report); return its typed rows."""
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    result = run_combine(spark, kl, ef, config or default_config(output_dir=_run_dir(spark, "combined")))
    return result.rows.orderBy(*ARRIVAL).select("file_name", "row_no", *[c for c in result.rows.columns if c not in ARRIVAL])


def _sink_config(spark, fmt: str) -> CombineConfig:
    return default_config(
        output_format=fmt, keep=["Open time", "Open"], renames={"Open time": "Datetime"}, utc_columns=["Datetime"],
        output_dir=_run_dir(spark, "combined"),
    )


def write_csv(spark, folder):
    """Write the default series as one-header CSV; return the output read back."""
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    result = run_combine(spark, kl, ef, _sink_config(spark, "csv"))
    return read_csv_output(spark, result.output_path, [c.name for c in result.spec])


def write_parquet(spark, folder):
    """Write the default series as typed Parquet; return the output read back."""
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    result = run_combine(spark, kl, ef, _sink_config(spark, "parquet"))
    return read_ordered_parquet(spark, result.output_path)


def integrity_report(spark, folder):
    """Write the default series' integrity report; return its lines."""
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    result = run_combine(spark, kl, ef, default_config(output_dir=_run_dir(spark, "combined")))
    return spark.read.text(result.report_path).withColumnRenamed("value", "line")


# --- archives: checksums, replacements, manifests --------------------------------

def verify_checksums(spark, folder, checksum_enabled: bool = True):
    (ab,) = _tables(spark, folder, "archive_blobs")
    return checksums.verify_checksums(ab, checksum_enabled)


def checksum_summary(spark, folder):
    (ab,) = _tables(spark, folder, "archive_blobs")
    return checksums.checksum_summary(checksums.verify_checksums(ab))


def replaced_archives(spark, folder):
    ab, rl = _tables(spark, folder, "archive_blobs", "replacement_log")
    return checksums.replaced_archives(ab, rl)


def symbol_universe(spark, folder, market: str = "spot"):
    (ei,) = _tables(spark, folder, "exchange_info")
    return exchange_info.symbol_universe(ei, market)


def exchange_info_changes(spark, folder):
    (ei,) = _tables(spark, folder, "exchange_info")
    return exchange_info.exchange_info_changes(ei)


def manifest_monthly(spark, folder):
    dr, ei = _tables(spark, folder, "download_requests", "exchange_info")
    return manifest.manifest_monthly(dr, ei)


def manifest_daily(spark, folder):
    dr, ei = _tables(spark, folder, "download_requests", "exchange_info")
    return manifest.manifest_daily(dr, ei)


def manifest_plan(spark, folder):
    dr, ei = _tables(spark, folder, "download_requests", "exchange_info")
    return manifest.manifest_plan(dr, ei).drop("directory", "sidecar")


def archive_locations(spark, folder):
    dr, ei = _tables(spark, folder, "download_requests", "exchange_info")
    return manifest.manifest_plan(dr, ei).select("request_id", "directory", "file_name", "path", "sidecar")


def pending_archives(spark, folder):
    dr, ei, ab = _tables(spark, folder, "download_requests", "exchange_info", "archive_blobs")
    return manifest.pending_archives(manifest.manifest_plan(dr, ei), ab)


def archive_destinations(spark, folder):
    """Where each planned download is saved, by its request's folder and date range."""
    dr, ei = _tables(spark, folder, "download_requests", "exchange_info")
    return manifest.archive_destinations(dr, ei)


def symbol_status_history(spark, folder):
    """When each symbol was listed with which trading status; documents left out are written beside it."""
    (feed,) = _tables(spark, folder, "exchange_info_feed")
    left_out = exchange_info.symbol_documents(feed).where("symbols is null").drop("symbols")
    left_out.write.parquet(_run_dir(spark, "documents-left-out"))
    return exchange_info.symbol_status_history(feed)


# --- the clean bar table ------------------------------------------------------------

def clean_bars(spark, folder):
    """Write one valid bar per series and open time, and the rejected records; return the bars."""
    (kl,) = _tables(spark, folder, "kline_lines")
    return bar_table_jobs.write_clean_bars(spark, kl, _run_dir(spark, "clean-bars")).bars


def resample_bars(spark, folder):
    """Daily bars from every series of shorter bars."""
    (kl,) = _tables(spark, folder, "kline_lines")
    daily = bar_table.resample_bars(bar_table.clean_bars(kl), "1d")
    day = F.to_date(F.timestamp_micros("start_us")).alias("day")
    return daily.select(*[day if c == "start_us" else c for c in daily.columns])


def bars_vs_trades(spark, folder):
    """Published bars against a recount of the trades behind them."""
    kl, tl = _tables(spark, folder, "kline_lines", "trade_lines")
    return bar_table.bars_vs_trades(bar_table.clean_bars(kl), trades.load_trades(tl))


def backfill_plan(spark, folder):
    """Days on which a series lacks bars, with the archive that would fill them."""
    ef, kl, ab, ma = _tables(spark, folder, "extracted_files", "kline_lines", "archive_blobs", "mirror_archives")
    return backfill.backfill_plan(ef, backfill.filled_steps(kl), ab, ma)


def backfill_bars(spark, folder):
    """Bars that the source's daily archives add to the series."""
    ef, kl, ab, ma = _tables(spark, folder, "extracted_files", "kline_lines", "archive_blobs", "mirror_archives")
    return bar_table_jobs.backfill_bars(spark, ef, kl, ab, ma, _run_dir(spark, "backfill")).bars


# --- bars held against each other -----------------------------------------------------

def exchange_outages(spark, folder, share: float = 0.5):
    """Times at which at least a share of a market's series stopped at once."""
    (editions,) = _tables(spark, folder, "bar_editions")
    return series_checks.exchange_outages(bar_table.clean_bars(editions), share)


def price_spikes(spark, folder, limit: float = 0.1):
    """Bars whose prices lie far off those of the bars around them."""
    (editions,) = _tables(spark, folder, "bar_editions")
    return series_checks.price_spikes(bar_table.clean_bars(editions), limit)


def monthly_vs_daily_archives(spark, folder):
    """Bars in which the monthly and the daily edition of a series disagree."""
    (editions,) = _tables(spark, folder, "bar_editions")
    return series_checks.monthly_vs_daily_archives(editions)


def misfiled_series(spark, folder, share: float = 0.5):
    """Bar files that hold another symbol's bars."""
    (editions,) = _tables(spark, folder, "bar_editions")
    return series_checks.misfiled_series(editions, share)


def gaps_while_trading(spark, folder):
    """Missing bars of every gap, by whether the symbol traded at the time."""
    kl, feed = _tables(spark, folder, "kline_lines", "exchange_info_feed")
    counting = exchange_info.symbol_documents(feed).where("symbols is not null")
    return trading_gaps.gaps_while_trading(rollups.series_gaps(kl), exchange_info.symbol_status_history(feed), counting)


def symbol_correlations(spark, folder, least: int = 30):
    """Correlation of returns for every pair of bar series of a market and interval."""
    (kl,) = _tables(spark, folder, "kline_lines")
    return correlations.symbol_correlations(bar_table.clean_bars(kl), least)


# --- trades ------------------------------------------------------------------------

def load_trades(spark, folder):
    """Typed trades of all markets, written to the shared folder and read back."""
    (tl,) = _tables(spark, folder, "trade_lines")
    return loads.write_trades(spark, tl)


def load_agg_trades(spark, folder):
    (tl,) = _tables(spark, folder, "trade_lines")
    return loads.write_agg_trades(spark, tl)


def load_futures_bars(spark, folder):
    (kl,) = _tables(spark, folder, "kline_lines")
    return loads.write_futures_bars(spark, kl)


def trade_id_gaps(spark, folder):
    (tl,) = _tables(spark, folder, "trade_lines")
    return trade_ops.trade_id_gaps(trades.load_trades(tl))


def agg_trade_consistency(spark, folder):
    (tl,) = _tables(spark, folder, "trade_lines")
    return trade_ops.agg_trade_consistency(trades.load_agg_trades(tl))


def trade_volume_by_bar(spark, folder):
    (tl,) = _tables(spark, folder, "trade_lines")
    return trade_ops.trade_volume_by_bar(trades.load_trades(tl))


def agg_trades_vs_trades(spark, folder):
    """Every aggregate trade against the single trades in its id range."""
    (tape,) = _tables(spark, folder, "trade_tape")
    return trade_checks.agg_trades_vs_trades(trades.load_agg_trades(tape), trades.load_trades(tape))


def spot_futures_basis(spark, folder):
    """Every futures trade with the spot price of its symbol at that moment."""
    (tape,) = _tables(spark, folder, "trade_tape")
    return trade_checks.spot_futures_basis(trades.load_trades(tape))


def volume_bars(spark, folder, count: int = 100):
    """Price bars of equal traded volume for every market and symbol."""
    (tl,) = _tables(spark, folder, "trade_lines")
    return volumes.volume_bars(trades.load_trades(tl), count)


def approx_trade_price_quantiles(spark, folder):
    (tl,) = _tables(spark, folder, "trade_lines")
    return trade_ops.approx_trade_price_quantiles(trades.load_trades(tl))


def approx_distinct_trades(spark, folder):
    (tl,) = _tables(spark, folder, "trade_lines")
    return trade_ops.approx_distinct_trades(trades.load_trades(tl))


# --- archives: zip contents ---------------------------------------------------------

def select_archives(spark, folder, directory=None, symbol=None, interval=None):
    """Monthly bar archives by month: those of a directory, symbol or interval, or all whose name fits their folder."""
    (ab,) = _tables(spark, folder, "archive_blobs")
    return archives.select_archives(ab, directory, symbol, interval)


def archive_rows(spark, folder):
    (ab,) = _tables(spark, folder, "archive_blobs")
    return archives.archive_rows(ab)


def restore_headers(spark, folder):
    (ab,) = _tables(spark, folder, "archive_blobs")
    return archives.restore_headers(archives.archive_rows(ab))



# --- archive jobs that write files ------------------------------------------------

def _run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a file-writing job under the shared checkpoint folder."""
    return scratch_path(spark, f"{job}/{uuid.uuid4().hex}")


def verify_archives(spark, folder, checksum_enabled: bool = True):
    """Verify every held archive, write the status log with totals; return the log rows."""
    (ab,) = _tables(spark, folder, "archive_blobs")
    return verify_job.verify_archives(spark, ab, _run_dir(spark, "checksum-log"), checksum_enabled).statuses


def checksum_log_text(spark, folder):
    """Verify every held archive and write the log as a text file; return its lines, numbered."""
    (ab,) = _tables(spark, folder, "archive_blobs")
    return verify_job.verify_archives(spark, ab, _run_dir(spark, "checksum-log")).lines


def extract_archives(spark, folder, symbol=None, interval=None, output_dir=None, overwrite: bool = True):
    """Extract monthly bar archives into header-first CSVs; return one row per member.

    All series are extracted unless a symbol or interval is named; a fresh folder is written unless one is given.
    """
    (ab,) = _tables(spark, folder, "archive_blobs")
    target = output_dir or _run_dir(spark, "extracted")
    return extract_job.extract_archives(spark, ab, target, symbol=symbol, interval=interval, overwrite=overwrite).members


def extract_log(spark, folder):
    """Extract every monthly bar archive and write the run's text summary; return its lines."""
    (ab,) = _tables(spark, folder, "archive_blobs")
    return extract_job.write_summary(extract_job.extract_archives(spark, ab, _run_dir(spark, "extracted")))


def archives_to_bars(spark, folder):
    """All held bar archives as one typed table, extracted, combined and audited in one run."""
    (ab,) = _tables(spark, folder, "archive_blobs")
    return archive_bars.archives_to_bars(spark, ab, _run_dir(spark, "archive-bars")).bars


def refresh_archives(spark, folder):
    """Put the source's verified copies of damaged or outdated archives into a landing area."""
    ab, ma = _tables(spark, folder, "archive_blobs", "mirror_archives")
    run = _run_dir(spark, "refresh")
    return refresh.refresh_archives(spark, ab, ma, f"{run}/landing", f"{run}/statuses")


def apply_corrections(spark, folder):
    """Bars that the source's corrected archives add, change or remove."""
    ab, ma = _tables(spark, folder, "archive_blobs", "mirror_archives")
    return corrections.apply_corrections(spark, ab, ma, _run_dir(spark, "corrections")).changes


def deliver_requests(spark, folder):
    """The bars of every archive that the download requests ask for."""
    dr, ei, ab, ma = _tables(spark, folder, "download_requests", "exchange_info", "archive_blobs", "mirror_archives")
    return deliveries.deliver_requests(spark, dr, ei, ab, ma, _run_dir(spark, "deliveries")).bars


def _cutoffs(arrivals: DataFrame, runs: int) -> list:
    """``runs - 1`` arrival-time cut-offs that split the listed files into steps."""
    if runs <= 1:
        return []
    probs = [i / runs for i in range(1, runs)]
    row = arrivals.select(F.percentile_approx(F.unix_micros(F.col("modified_at").cast("timestamp")), probs, 10_000).alias("q")).collect()[0]
    return sorted({datetime.fromtimestamp(us / 1e6, tz=timezone.utc).replace(tzinfo=None) for us in (row["q"] or [])})


def incremental_combine(spark, folder, runs: int = 3, config: CombineConfig | None = None):
    """Combine the default series in several runs as its files arrive; return the final rows.

    Cut-offs split the series' file arrival times into ``runs`` steps (the last
    takes everything), so later runs see new and late files. The final rows
    equal one full combine.
    """
    kl, ef = _tables(spark, folder, "kline_lines", "extracted_files")
    config = config or default_config()
    state = _run_dir(spark, "incremental")
    directory = series_directory(config.market, config.dataset, config.symbol, config.interval)
    arrivals = ef.where(month_range_filter(F.col("path"), directory, config.symbol, config.interval, config.start, config.end))
    result = None
    for cutoff in _cutoffs(arrivals, runs) + [None]:
        result = incremental.run_once(spark, kl, ef, config, state, cutoff)
    return result.rows



# --- rejected and unreadable inputs ------------------------------------------------

def archive_errors(spark, folder):
    """Held archives that cannot be expanded: unreadable bytes or no CSV member, with the reason."""
    (ab,) = _tables(spark, folder, "archive_blobs")
    return archives.archive_errors(ab)


def rejected_requests(spark, folder):
    """Download requests refused for an unknown market or a futures-only dataset on spot."""
    (dr,) = _tables(spark, folder, "download_requests")
    return manifest.rejected_requests(dr)


def invalid_exchange_info(spark, folder):
    """Stored exchange-info documents whose body is not a valid JSON object."""
    (ei,) = _tables(spark, folder, "exchange_info")
    return exchange_info.invalid_documents(ei)


def quarantined_trades(spark, folder):
    """Trade and aggregate-trade lines left out of the typed tables for a wrong field count."""
    (tl,) = _tables(spark, folder, "trade_lines")
    plain = trades.quarantined_trades(tl).withColumn("dataset", F.lit("trades"))
    agg = trades.quarantined_agg_trades(tl).withColumn("dataset", F.lit("aggTrades"))
    return plain.unionByName(agg).select("dataset", "file_path", "line_no", "n_fields", "text")


def unknown_intervals(spark, folder):
    """Bar series whose interval label is not one of the sixteen published labels."""
    (kl,) = _tables(spark, folder, "kline_lines")
    return findings.unknown_interval_series(kl)
