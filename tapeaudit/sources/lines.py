"""Scan landed bar lines into numbered records with provenance.

Layout at scale: exact copies of a line are first collapsed map-side, then the
distinct lines are hash-partitioned by ``(file_path, chunk)`` where ``chunk`` is
a fixed-size block of line numbers. A hot file (or a hot series made of many
files) is therefore spread over many tasks, and every later per-record step
(header removal, typing, within-chunk windows) runs inside that one
partitioning. File-level facts such as "line 1 was a header" travel through a
small per-chunk table that is co-partitioned with the records, so joining it
back never reshuffles the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeaudit.functions.paths import bar_file_columns
from tapeaudit.schema import BAR_FIELDS, BAR_HEADER

# Lines per chunk: the unit of parallelism inside one file. Large enough that the
# per-chunk table stays a tiny fraction of the data, small enough that one chunk
# is a comfortable task slice.
DEFAULT_CHUNK_ROWS = 1 << 20

CHUNK_KEY = ["file_path", "chunk"]


def clean_text(line: Column, line_no: Column) -> Column:
    """Strip one trailing CR; on line 1 also a leading byte-order mark."""
    text = F.regexp_replace(line, r"\r$", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def field_count(text: Column) -> Column:
    """Number of comma-separated fields, 0 for an empty line."""
    return F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, ",", -1)))


def split_fields(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ",", -1))


def distinct_lines(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, path_filter: Column | None = None) -> DataFrame:
    """One row per (file_path, line_no), hash-partitioned by (file_path, chunk).

    A line delivered twice counts once (the smallest text when copies differ).
    ``path_filter`` (an expression on ``file_path``) is applied before any
    shuffle so it reaches the Parquet scan. Exact copies are collapsed by a
    keys-only aggregate that combines inside each map task before its shuffle,
    so even a line delivered millions of times sends at most one copy per task
    onward and never floods the task that owns its file.
    """
    df = lines.select("file_path", "line_no", "line")
    if path_filter is not None:
        df = df.where(path_filter)
    # Keys are never null; saying so up front keeps every branch of a plan
    # reading the same scan, so the shuffles below are shared rather than repeated.
    df = df.withColumn("chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_rows))).where(
        F.col("file_path").isNotNull() & F.col("chunk").isNotNull()
    )
    return (
        df.distinct()
        .repartition(*CHUNK_KEY)
        .groupBy("file_path", "chunk", "line_no")
        .agg(F.min("line").alias("line"))
    )


def bar_path_filter() -> Column:
    return bar_file_columns(F.col("file_path"))["is_bar_file"]


def csv_under_extracted() -> Column:
    """A cheap per-line test (prefix and suffix) that keeps every bar file's lines.

    The exact bar-file test runs once per slice in :func:`slice_table`; this one
    only keeps other files' lines out of the shuffle.
    """
    return F.col("file_path").startswith("extracted/") & F.lower(F.col("file_path")).endswith(".csv")


# Attributes every slice row carries: its series and its file's place in arrival order.
FILE_ATTRS = ["market", "dataset", "symbol", "interval", "year", "month", "part", "file_name"]


def bar_lines(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, path_filter: Column | None = None) -> DataFrame:
    """Every distinct line of candidate bar files, cleaned and split, header lines included.

    Columns: file_path, chunk, line_no, line, text, is_header, n_fields,
    malformed, fields. Whether a file is a bar file, and its series and arrival
    attributes, are decided per slice by :func:`slice_table` and joined back by
    :func:`attach_slices`, so no path regex runs per line.
    """
    flt = csv_under_extracted() if path_filter is None else (csv_under_extracted() & path_filter)
    df = distinct_lines(kline_lines, chunk_rows, flt)
    text = clean_text(F.col("line"), F.col("line_no"))
    return df.select("file_path", "chunk", "line_no", "line", text.alias("text")).select(
        "*",
        ((F.col("line_no") == 1) & (F.col("text") == F.lit(BAR_HEADER))).alias("is_header"),
        field_count(F.col("text")).alias("n_fields"),
        split_fields(F.col("text")).alias("fields"),
    ).withColumn("malformed", F.col("n_fields") != 12)


def slice_table(lines: DataFrame, extra: dict[str, Column] | None = None, daily: bool = False) -> DataFrame:
    """One row per (file_path, chunk) slice of a bar file, with the file's attributes.

    Slices of files that are not bar files are dropped here. ``has_header`` and
    ``file_first_line`` are file-level facts known to one slice each; windows over
    this small table spread them to every slice of the file. ``extra`` adds named
    per-slice aggregates (for example a slice's last value).
    """
    aggs = [
        F.max(F.col("is_header").cast("int")).alias("_hdr"),
        F.min("line_no").alias("_first"),
        *[expr.alias(name) for name, expr in (extra or {}).items()],
    ]
    attrs = bar_file_columns(F.col("file_path"), daily)
    per_file = Window.partitionBy("file_path")
    return (
        lines.groupBy(*CHUNK_KEY)
        .agg(*aggs)
        .where(attrs["is_bar_file"])
        .select("*", *[attrs[k].alias(k) for k in FILE_ATTRS])
        .withColumn("has_header", F.max("_hdr").over(per_file) == 1)
        .withColumn("file_first_line", F.min("_first").over(per_file))
        .drop("_hdr", "_first")
    )


def attach_slices(lines: DataFrame, slices: DataFrame, columns: list[str]) -> DataFrame:
    """Join slice-level facts back to the lines and turn lines into records.

    Adds the file attributes, ``has_header``, ``file_first_line`` and ``columns``;
    lines of non-bar files find no slice and drop out. The slice side is small and
    is repartitioned on the slice key, so the lines, already hash-partitioned by
    that key, are not shuffled again. Recognised header lines are dropped and
    ``row_no`` counts from the first record.
    """
    side = slices.select(*CHUNK_KEY, *FILE_ATTRS, "has_header", "file_first_line", *columns).repartition(*CHUNK_KEY)
    return (
        lines.join(side, CHUNK_KEY)
        .where(~F.col("is_header"))
        .withColumn("row_no", F.col("line_no") - F.col("has_header").cast("long"))
    )


def bar_records(
    kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, path_filter: Column | None = None, daily: bool = False
) -> DataFrame:
    """All records of bar files: every line that is not a recognised header.

    Monthly files only, unless ``daily`` asks for the files of single days too.

    Columns: file_path, chunk, line_no, row_no, has_header, file_first_line,
    text, n_fields, malformed, fields, plus the series and arrival attributes of
    the path.
    """
    lines = bar_lines(kline_lines, chunk_rows, path_filter)
    return attach_slices(lines, slice_table(lines, daily=daily), [])


def field_columns(fields: Column | None = None) -> list[Column]:
    """The twelve raw field texts by position, named by their internal names."""
    fields = F.col("fields") if fields is None else fields
    return [F.get(fields, i).alias(name) for i, name in enumerate(BAR_FIELDS)]


def scan_bars(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every record of every bar file, monthly or daily, with its row number, field count and split fields."""
    return bar_records(kline_lines, chunk_rows, daily=True).select(
        "file_path",
        "row_no",
        F.col("n_fields").cast("int").alias("n_fields"),
        "malformed",
        "fields",
    )
