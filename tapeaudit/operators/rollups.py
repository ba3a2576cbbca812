"""Per-series and per-segment aggregates of the audit: counts, shares, units, gaps, coverage.

All aggregates here are grouped by small keys (series, issue, unit), so Spark
combines map-side before shuffling; only a few rows per series cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeaudit.functions.paths import bar_file_columns
from tapeaudit.operators.audit import SERIES, annotated_bars, audited_bars, missing_header, of_one_day, record_checks, typed_records
from tapeaudit.sources.inventory import bar_files
from tapeaudit.sources.lines import DEFAULT_CHUNK_ROWS, bar_records


def run_stats_frame(records: DataFrame, extracted_files: DataFrame) -> DataFrame:
    """Files selected and processed, rows read and written, per series."""
    files = bar_files(extracted_files).groupBy(*SERIES).agg(F.count(F.lit(1)).alias("files_selected"))
    rows = records.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("malformed")).alias("rows_written"),
    )
    return (
        files.join(rows, SERIES, "full")
        .select(
            *SERIES,
            F.coalesce("files_selected", F.lit(0)).cast("long").alias("files_selected"),
            F.coalesce("files_selected", F.lit(0)).cast("long").alias("files_processed"),
            F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
        )
    )


def run_stats(kline_lines: DataFrame, extracted_files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return run_stats_frame(bar_records(kline_lines, chunk_rows), extracted_files)


def _pct(count, rows_read):
    return F.round(F.lit(100.0) * count / F.greatest(rows_read, F.lit(1)), 6)


def series_issue_counts(ledger: DataFrame, stats: DataFrame) -> DataFrame:
    """Count per series and issue with its share of the series' rows read."""
    counts = ledger.groupBy(*SERIES, "issue").agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.join(stats.select(*SERIES, "rows_read"), SERIES, "left")
        .withColumn("rows_read", F.coalesce("rows_read", F.lit(0)).cast("long"))
        .withColumn("pct", _pct(F.col("count"), F.col("rows_read")))
    )


# Marker counted in the same pass as the findings: one per record read.
_READ = "__rows_read"


def counts_in_one_pass(annotated: DataFrame, extracted_files: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Finding counts per ``keys`` and issue, and rows read per ``keys``, from one aggregation.

    Each record emits its firing checks, and those of monthly files a read marker, so findings and row
    counts come out of the same map-side-combined aggregate; zero-byte files are
    counted from the listing. Returns (counts with symbols per group, rows read).
    """
    hits = [F.when(F.coalesce(pred, F.lit(False)), F.lit(key)) for key, pred, _ in record_checks()]
    hits += [F.when(missing_header(), F.lit("missing_or_unexpected_header")), F.when(~of_one_day(F.col("file_name")), F.lit(_READ))]
    group = list(dict.fromkeys([*keys, "symbol"]))
    exploded = annotated.select(*group, F.explode(F.array_compact(F.array(*hits))).alias("issue"))
    attrs = bar_file_columns(F.col("path"))
    empty = extracted_files.where(attrs["is_bar_file"] & (F.col("length") == 0)).select(
        *[attrs[k].alias(k) for k in group], F.lit("empty_file").alias("issue")
    )
    per_symbol = (
        exploded.unionByName(empty)
        .groupBy(*group, "issue")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    rows = per_symbol.where(F.col("issue") == _READ).groupBy(*keys).agg(F.sum("count").cast("long").alias("rows_read"))
    counts = (
        per_symbol.where(F.col("issue") != _READ)
        .groupBy(*keys, "issue")
        .agg(F.sum("count").cast("long").alias("count"), F.countDistinct("symbol").cast("long").alias("symbols"))
    )
    return counts, rows


def _with_pct(counts: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        counts.join(rows, keys, "left")
        .withColumn("rows_read", F.coalesce("rows_read", F.lit(0)).cast("long"))
        .withColumn("pct", _pct(F.col("count"), F.col("rows_read")))
    )


def audit_all_series(kline_lines: DataFrame, extracted_files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Issue counts per series and issue key over every bar series at once."""
    counts, rows = counts_in_one_pass(annotated_bars(kline_lines, chunk_rows), extracted_files, SERIES)
    return _with_pct(counts, rows, SERIES).select(*SERIES, "issue", "count", "rows_read", "pct")


def issue_counts(kline_lines: DataFrame, extracted_files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Count and share per series and issue, ranked within the series by count then issue."""
    counts, rows = counts_in_one_pass(audited_bars(kline_lines, chunk_rows), extracted_files, SERIES)
    rank = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("count"), "issue"))
    return _with_pct(counts, rows, SERIES).select(*SERIES, "issue", "count", "pct", rank.cast("int").alias("rank"))


def audit_by_segment(kline_lines: DataFrame, extracted_files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Issue rates rolled up by market, dataset and interval across symbols."""
    seg = ["market", "dataset", "interval"]
    counts, rows = counts_in_one_pass(audited_bars(kline_lines, chunk_rows), extracted_files, seg)
    return _with_pct(counts, rows, seg).select(*seg, "issue", "symbols", "count", "rows_read", "pct")


def timestamp_units(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Histogram of epoch units over both time cells of well-formed records, per series."""
    recs = typed_records(bar_records(kline_lines, chunk_rows, daily=True)).where(~F.col("malformed"))
    return (
        recs.select(*SERIES, F.explode(F.array("open_unit", "close_unit")).alias("unit"))
        .where(F.col("unit").isNotNull())
        .groupBy(*SERIES, "unit")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def series_gaps(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every forward gap: where it starts and ends and how many bars are missing."""
    ann = annotated_bars(kline_lines, chunk_rows)
    step = F.col("step_us")
    return ann.where(step.isNotNull() & (F.col("delta_us") > step)).select(
        *SERIES, "file_path", "row_no",
        (F.col("prev_open_us") + step).alias("gap_start_us"),
        F.col("open_us").alias("gap_end_us"),
        F.greatest(F.floor(F.col("delta_us") / step) - 1, F.lit(0)).cast("long").alias("missing"),
    )


def series_coverage(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Time covered, bars present, distinct open times and completeness per series."""
    recs = typed_records(bar_records(kline_lines, chunk_rows, daily=True)).where(
        ~F.col("malformed") & F.col("open_us").isNotNull()
    )
    # Distinct open times first grouped by (series, open time): spreads a hot series
    # over many tasks, then a small per-series rollup.
    per_open = recs.groupBy(*SERIES, "open_us").agg(F.count(F.lit(1)).alias("n"), F.first("step_us").alias("step_us"))
    agg = per_open.groupBy(*SERIES).agg(
        F.min("open_us").alias("first_us"),
        F.max("open_us").alias("last_us"),
        F.sum("n").cast("long").alias("bars"),
        F.count(F.lit(1)).cast("long").alias("distinct_opens"),
        F.first("step_us").alias("step_us"),
    )
    expected = F.floor((F.col("last_us") - F.col("first_us")) / F.col("step_us")) + 1
    return agg.select(
        *SERIES, "first_us", "last_us", "bars", "distinct_opens",
        expected.cast("long").alias("expected"),
        (F.col("distinct_opens") / expected).alias("completeness"),
    )
