"""The extracted-file listing as a table: bar file inventory and month-range selection."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeaudit.functions.paths import base_name, bar_file_columns
from tapeaudit.sources.lines import DEFAULT_CHUNK_ROWS, bar_lines

INVENTORY_COLUMNS = [
    "path", "market", "dataset", "symbol", "interval", "year", "month", "part",
    "records", "empty", "has_header",
]


def bar_files(extracted_files: DataFrame) -> DataFrame:
    """Listed bar files with their series and arrival attributes."""
    attrs = bar_file_columns(F.col("path"))
    return extracted_files.where(attrs["is_bar_file"]).select(
        "path", "length", "modified_at",
        *[attrs[k].alias(k) for k in ["market", "dataset", "symbol", "interval", "year", "month", "part", "file_name"]],
    )


def file_line_stats(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per bar file: records (distinct lines other than a recognised header) and header state."""
    lines = bar_lines(kline_lines, chunk_rows)
    return lines.groupBy("file_path").agg(
        F.sum((~F.col("is_header")).cast("long")).alias("records"),
        F.max(F.col("is_header")).alias("has_header"),
    )


def extracted_file_inventory(extracted_files: DataFrame, kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every listed bar file with series, month, part, record count, emptiness and header state."""
    stats = file_line_stats(kline_lines, chunk_rows).withColumnRenamed("file_path", "path")
    return (
        bar_files(extracted_files)
        .join(stats, "path", "left")
        .select(
            "path", "market", "dataset", "symbol", "interval", "year", "month", "part",
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            (F.col("length") == 0).alias("empty"),
            F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        )
    )


def month_index(yyyy_mm: str) -> int:
    """'2025-03' as a month count (year * 12 + month - 1); validates the text."""
    year, month = yyyy_mm.split("-")
    y, m = int(year), int(month)
    if not 1 <= m <= 12 or len(year) != 4:
        raise ValueError(f"month must be YYYY-MM, got {yyyy_mm!r}")
    return y * 12 + m - 1


def month_range_pattern(symbol: str, interval: str) -> str:
    """Regex for ``SYMBOL-INTERVAL-YYYY-MM[-partN].csv`` (any case, month 01-12)."""
    return (
        r"(?i)^" + re.escape(symbol) + "-" + re.escape(interval)
        + r"-([0-9]{4})-(0[1-9]|1[0-2])(-part([0-9]+))?\.csv$"
    )


def name_in_month_range(path: Column, symbol: str, interval: str, start: str, end: str) -> Column:
    """True when the file name of ``path`` is a monthly file of the series within the range."""
    lo, hi = month_index(start), month_index(end)
    if lo > hi:
        raise ValueError(f"start month {start} is after end month {end}")
    pattern = month_range_pattern(symbol, interval)
    name = base_name(path)
    months = F.regexp_extract(name, pattern, 1).cast("int") * 12 + F.regexp_extract(name, pattern, 2).cast("int") - 1
    return name.rlike(pattern) & months.between(lo, hi)


def select_month_range(
    extracted_files: DataFrame,
    symbol: str,
    interval: str,
    start: str,
    end: str,
    directory: str | None = None,
) -> DataFrame:
    """Files of one symbol and interval within an inclusive month range, in arrival order.

    Only names are compared (ignoring case), never content; zero-byte files are
    included. ``directory`` optionally restricts the search to files directly
    inside one folder. Rank follows year, month, numeric part (1 when absent),
    then name. The ranked listing is one series' files, a small table.
    """
    pattern = month_range_pattern(symbol, interval)
    name = base_name(F.col("path"))
    df = extracted_files.where(name_in_month_range(F.col("path"), symbol, interval, start, end))
    if directory is not None:
        prefix = directory.rstrip("/") + "/"
        df = df.where(F.col("path").startswith(prefix) & (F.length("path") - F.length(name) == len(prefix)))
    df = df.select(
        "path",
        F.regexp_extract(name, pattern, 1).cast("int").alias("year"),
        F.regexp_extract(name, pattern, 2).cast("int").alias("month"),
        F.coalesce(F.nullif(F.regexp_extract(name, pattern, 4), F.lit("")).cast("int"), F.lit(1)).alias("part"),
        name.alias("file_name"),
    )
    order = Window.orderBy("year", "month", "part", "file_name", "path")
    return df.withColumn("rank", F.row_number().over(order).cast("long")).drop("file_name")
