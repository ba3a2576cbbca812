"""Incremental combine-and-audit of one bar series: each run parses only new files.

State lives in a durable folder (on a cluster, under the shared checkpoint
folder or any table location):

- ``records/run=<id>/``: typed records of the files a run parsed;
- ``staged/run=<id>/``: the new files a run found;
- ``committed/run=<id>/``: the same files, written only after the run's
  records, which marks the run as complete.

A run lists the series' arrived files (listing rows up to its cut-off), drops
those committed with the same lines, parses and types only the rest, writes their
records, then commits. A file whose lines land after its listing is parsed again; its newest
version counts. Records of a run that stopped before committing are never read,
and its files are parsed again by the next run, so output is never duplicated.

The expensive part, text parsing and typing, is done once per file. Arrival
order and open-time deltas are recomputed over all committed records on every
run, from typed long values, so a late file that sorts before files already
processed is put in its place and the deltas after it are corrected; the
result always equals one full run over the same files.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.operators.audit import issue_ledger_frame, typed_records, with_open_deltas
from tapeaudit.operators.findings import first_findings
from tapeaudit.operators.rollups import run_stats_frame, series_issue_counts
from tapeaudit.plans.combine import (
    ARRIVAL,
    TYPED_COLUMNS,
    CombineConfig,
    collected_findings,
    month_range_filter,
    report_lines,
    series_directory,
    total_stats,
)
from tapeaudit.session import prepare
from tapeaudit.sinks.files import write_text_lines
from tapeaudit.sources.inventory import month_index
from tapeaudit.sources.lines import bar_records


@dataclass
class IncrementalRun:
    """What one run did and the refreshed results over everything committed so far."""

    run_id: str
    new_files: int
    rows: DataFrame
    issue_counts: DataFrame
    examples: DataFrame
    stats: DataFrame


def landed_by(column: str, cutoff: datetime) -> Column:
    """True for rows whose time column (a UTC wall time) is at or before ``cutoff``.

    A naive ``cutoff`` is read as UTC; the comparison is on microseconds, so the
    driver's own time zone never matters.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    us = int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    return F.unix_micros(F.col(column).cast("timestamp")) <= F.lit(us)


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``; a run may have left the folder without any file."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


SEEN = ["n_lines", "newest"]


def committed_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest committed version of each file: file_path, run, n_lines and newest as seen then."""
    versions = _read_or_empty(spark, f"{state_dir}/committed", "file_path string, n_lines long, newest long, version long, run string")
    return versions.groupBy("file_path").agg(F.max_by(F.struct("run", *SEEN), "version").alias("last")).select("file_path", "last.*")


def committed_records(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """Typed records of the newest committed version of every file.

    Records of interrupted runs and of versions since replaced are skipped.
    """
    records = _read_or_empty(spark, f"{state_dir}/records", schema)
    return records.join(committed_files(spark, state_dir).select("run", "file_path"), ["run", "file_path"]).drop("run")


def run_once(
    spark: SparkSession,
    kline_lines: DataFrame,
    extracted_files: DataFrame,
    config: CombineConfig,
    state_dir: str,
    cutoff: datetime | None = None,
) -> IncrementalRun:
    """One incremental run with everything landed up to ``cutoff`` (all of it when None)."""
    prepare(spark)
    if month_index(config.start) > month_index(config.end):
        raise ValueError(f"start month must not be after end month ({config.start} > {config.end})")
    directory = series_directory(config.market, config.dataset, config.symbol, config.interval)
    in_series = month_range_filter(F.col("path"), directory, config.symbol, config.interval, config.start, config.end)
    arrived = extracted_files.where(in_series)
    # The series predicate reaches the scan, so only this series' lines are ever read.
    lines = kline_lines.where(
        month_range_filter(F.col("file_path"), directory, config.symbol, config.interval, config.start, config.end)
    )
    if cutoff is not None:
        arrived = arrived.where(landed_by("modified_at", cutoff))
        lines = lines.where(landed_by("loaded_at", cutoff))
    run_id = uuid.uuid4().hex
    # A file is due if it is new or has lines that its last run did not see. Only paths and
    # landing times are read for that.
    landed = lines.groupBy("file_path").agg(F.count("*").alias("n_lines"), F.max(F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("newest"))
    present = arrived.select(F.col("path").alias("file_path")).join(landed, "file_path", "left")
    known = committed_files(spark, state_dir).select("file_path", F.struct(*SEEN).alias("known"))
    due = present.join(known, "file_path", "left").where(F.col("known").isNull() | ~F.struct(*SEEN).eqNullSafe(F.col("known")))
    # The due files are staged first, so records and commit marker name the same files.
    staged_path = f"{state_dir}/staged/run={run_id}"
    due.select("file_path", *SEEN).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    new_count = staged.count()

    def typed(part: DataFrame) -> DataFrame:
        records = typed_records(bar_records(part, config.chunk_rows))
        return records.select(F.lit(run_id).alias("run"), *[c for c in records.columns if c != "fields"])

    if new_count:
        # Semi join on the staged names: the planner broadcasts them when small,
        # and the filter runs before the scan's shuffle either way.
        wanted = lines.join(staged, "file_path", "left_semi")
        typed(wanted).write.mode("append").partitionBy("run").parquet(f"{state_dir}/records")
        version = F.lit(time.time_ns()).alias("version")
        staged.select("file_path", *SEEN, version, F.lit(run_id).alias("run")).write.mode("append").partitionBy("run").parquet(
            f"{state_dir}/committed"
        )
    records = committed_records(spark, state_dir, typed(lines).schema)
    return _refresh(spark, records, extracted_files, config, state_dir, run_id, new_count, in_series, cutoff)


def _refresh(spark, records, extracted_files, config, state_dir, run_id, new_count, in_series, cutoff) -> IncrementalRun:
    annotated = with_open_deltas(records)
    files = extracted_files.where(in_series)
    if cutoff is not None:
        files = files.where(landed_by("modified_at", cutoff))
    # Listed files count only once committed, so counts and rows describe the same files.
    files = files.join(committed_files(spark, state_dir).withColumnRenamed("file_path", "path").select("path"), "path")
    ledger = issue_ledger_frame(annotated, files, with_note=True)
    stats = run_stats_frame(annotated, files)
    counts = series_issue_counts(ledger, stats)
    rows = annotated.where(~F.col("malformed")).select(*ARRIVAL, *TYPED_COLUMNS)
    counts.write.mode("overwrite").parquet(f"{state_dir}/issue_counts")
    examples = first_findings(ledger, config.max_examples)
    examples.write.mode("overwrite").parquet(f"{state_dir}/issue_examples")
    totals = total_stats(stats)
    found = collected_findings(
        spark.read.parquet(f"{state_dir}/issue_counts").groupBy("issue").agg(F.sum("count").alias("count")), examples, totals["rows_read"]
    )
    write_text_lines(spark, report_lines(config, totals, *found), f"{state_dir}/report")
    return IncrementalRun(
        run_id=run_id,
        new_files=new_count,
        rows=rows.select("file_name", "row_no", *TYPED_COLUMNS),
        issue_counts=spark.read.parquet(f"{state_dir}/issue_counts"),
        examples=spark.read.parquet(f"{state_dir}/issue_examples"),
        stats=stats,
    )
