"""Queries over the annotated bar records: typed views, per-check findings, the ledger.

Every function takes the landed tables as DataFrames and returns a DataFrame; the
heavy lifting (scan, typing, deltas) lives in :mod:`tapeaudit.operators.audit`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeaudit.functions.paths import bar_file_columns, interval_known, step_us
from tapeaudit.operators.audit import (
    CHECK_GROUPS,
    SERIES,
    annotated_bars,
    audited_bars,
    file_level_findings,
    issue_ledger_frame,
    record_findings,
    typed_records,
)
from tapeaudit.sources.lines import DEFAULT_CHUNK_ROWS, bar_records


def _well_formed(kline_lines: DataFrame, chunk_rows: int) -> DataFrame:
    return typed_records(bar_records(kline_lines, chunk_rows, daily=True)).where(~F.col("malformed"))


def type_integers(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Integer bar fields of every well-formed record, with parse-error flags."""
    cols = ["file_path", "row_no"]
    for name in ["open_time", "close_time", "trades", "ignore"]:
        cols += [name, f"{name}_error"]
    return _well_formed(kline_lines, chunk_rows).select(*cols)


def type_floats(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Real-valued bar fields of every well-formed record; NaN literals are null, not errors."""
    values = ["open", "high", "low", "close", "volume", "quote_volume", "taker_base_volume", "taker_quote_volume"]
    errors = [f"{n}_error" for n in ["open", "high", "low", "close", "volume"]]
    return _well_formed(kline_lines, chunk_rows).select("file_path", "row_no", *values, *errors)


def normalize_epochs(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Epoch unit and microseconds of both time cells of every well-formed record."""
    return _well_formed(kline_lines, chunk_rows).select(
        "file_path", "row_no", "open_us", "open_unit", "close_us", "close_unit"
    )


def attach_step(kline_lines: DataFrame) -> DataFrame:
    """Expected bar length per series found in bar file paths; unknown labels are left out.

    Use :func:`unknown_interval_series` to report the series that were left out.
    """
    return _series_steps(kline_lines).where(F.col("known")).select(*SERIES, "step_us")


def unknown_interval_series(kline_lines: DataFrame) -> DataFrame:
    """Series whose interval label is not one of the sixteen published labels."""
    return _series_steps(kline_lines).where(~F.col("known")).select(*SERIES)


def _series_steps(kline_lines: DataFrame) -> DataFrame:
    attrs = bar_file_columns(F.col("file_path"))
    return (
        kline_lines.select("file_path")
        .where(attrs["is_bar_file"])
        .distinct()
        .select(*[attrs[k].alias(k) for k in SERIES])
        .distinct()
        .withColumn("step_us", step_us(F.col("interval")))
        .withColumn("known", interval_known(F.col("interval")))
    )


def open_time_deltas(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Open time minus the previous valid open time of the series, for each valid record."""
    return (
        annotated_bars(kline_lines, chunk_rows)
        .where(~F.col("malformed") & F.col("open_us").isNotNull())
        .select("file_path", "row_no", "open_us", "delta_us")
    )


def file_issues(kline_lines: DataFrame, extracted_files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Empty files, missing or unexpected headers, and records with the wrong field count."""
    records = bar_records(kline_lines, chunk_rows)
    files = file_level_findings(records, extracted_files).select(
        F.col("file_path").alias("path"), "issue",
        F.lit(None).cast("long").alias("row_no"), F.lit(None).cast("long").alias("detail"),
    )
    malformed = records.where(F.col("malformed")).select(
        F.col("file_path").alias("path"),
        F.lit("malformed_row_column_count").alias("issue"),
        "row_no",
        F.col("n_fields").cast("long").alias("detail"),
    )
    return files.unionByName(malformed)


def _findings(kline_lines: DataFrame, group: str, keep: list[str], chunk_rows: int, needs_deltas: bool) -> DataFrame:
    if needs_deltas:
        ann = annotated_bars(kline_lines, chunk_rows)
    else:
        ann = typed_records(bar_records(kline_lines, chunk_rows, daily=True))
    return record_findings(ann, CHECK_GROUPS[group], keep=keep)


def time_parse_issues(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Open or close times that fail integer parsing or lie below 10^9 (unknown unit)."""
    df = _findings(kline_lines, "time_parse", ["file_path", "row_no", "raw_open_time", "raw_close_time"], chunk_rows, False)
    raw = F.when(F.col("issue").startswith("open_"), F.col("raw_open_time")).otherwise(F.col("raw_close_time"))
    return df.select("file_path", "row_no", "issue", raw.alias("raw"))


def sequence_issues(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Backward moves, adjacent repeats and wrong steps (with gap and overlap sizes)."""
    df = _findings(kline_lines, "sequence", ["file_path", "row_no"], chunk_rows, True)
    return df.select("file_path", "row_no", "issue", "detail")


def unit_mismatch_issues(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Records whose open and close times parse in different epoch units."""
    df = _findings(kline_lines, "unit_mismatch", ["file_path", "row_no", "open_unit", "close_unit"], chunk_rows, False)
    return df.select("file_path", "row_no", "open_unit", "close_unit")


def close_time_issues(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Close before open, or close not on the bar's last tick."""
    df = _findings(kline_lines, "close_time", ["file_path", "row_no", "close_us"], chunk_rows, False)
    return df.select("file_path", "row_no", "issue", "close_us", F.col("detail").alias("expected_us"))


def price_issues(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Unparseable prices, or high and low inconsistent with the other prices."""
    return _findings(kline_lines, "price", ["file_path", "row_no"], chunk_rows, False).select("file_path", "row_no", "issue")


def volume_trade_issues(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Unparseable or negative volume and trade count."""
    return _findings(kline_lines, "volume_trade", ["file_path", "row_no"], chunk_rows, False).select("file_path", "row_no", "issue")


LEDGER_COLUMNS = [*SERIES, "issue", "year", "month", "part", "file_path", "row_no"]


def issue_ledger(kline_lines: DataFrame, extracted_files: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every finding of all 23 checks over all series, one row per finding."""
    return issue_ledger_frame(audited_bars(kline_lines, chunk_rows), extracted_files).select(*LEDGER_COLUMNS)


def first_findings(ledger: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` findings of each series and issue in arrival order, ranked from 1.

    The rank filter is planned as a per-partition group limit before the shuffle,
    so a very frequent issue ships only ``n`` rows per partition.
    """
    order = Window.partitionBy(*SERIES, "issue").orderBy(
        "year", "month", "part", "file_name", "file_path", F.col("row_no").asc_nulls_first()
    )
    return ledger.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def issue_examples(kline_lines: DataFrame, extracted_files: DataFrame, n: int = 15, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The first ``n`` findings of each issue per series, in arrival order."""
    ledger = issue_ledger_frame(audited_bars(kline_lines, chunk_rows), extracted_files)
    return first_findings(ledger, n).select(*SERIES, "issue", F.col("rank").cast("int").alias("rank"), "file_path", "row_no")
