"""Running integrity counts per bar series while bar lines land (Structured Streaming).

Each micro-batch of landed lines is handled by ``foreachBatch``:

1. The batch's lines are stored under ``lines/batch=<id>/bucket=<b>/``, the
   bucket being a hash of the file path, so later batches can read back one
   file's lines by partition pruning instead of scanning everything.
2. Every file the batch touched is audited whole: a file landing for the first
   time from the batch's own lines, a file seen before from all of its stored
   lines (a file's lines may land over several batches, repeated deliveries
   included). The result is per-file issue counts with deltas taken inside the
   file, and a per-file edge row (first and last valid open time, step, rows read).
3. Deltas across files are rebuilt from the edge table alone, one row per file:
   each file's first valid open time against the last valid open time of the
   nearest earlier file of its series in arrival order. A late file that
   belongs earlier therefore changes exactly the sequence findings it affects.
4. The running totals (same rows as the batch audit) are rewritten.

Every write of batch ``id`` goes to folders named by ``id`` and overwrites
them, so a batch replayed after a restart replaces its own output instead of
counting twice; the stream's checkpoint records which batches are done.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeaudit.functions.paths import bar_file_columns
from tapeaudit.operators.audit import SERIES, annotated_bars, issue_ledger_frame, record_findings
from tapeaudit.session import prepare
from tapeaudit.sources.lines import DEFAULT_CHUNK_ROWS

BUCKETS = 256
FILE_KEY = [*SERIES, "year", "month", "part", "file_name", "file_path"]
#: What the checks and the summaries read of a record; the texts and the other values need not be kept.
SUMMARISED = [
    *FILE_KEY, "line_no", "row_no", "file_first_line", "has_header", "malformed", "n_fields", "step_us", "delta_us",
    "open_time_error", "open_unit", "open_us", "close_time_error", "close_unit", "close_us",
    "open", "open_error", "high", "high_error", "low", "low_error", "close", "close_error",
    "volume", "volume_error", "trades", "trades_error",
]


@dataclass
class StreamState:
    """Folders of one running audit."""

    root: str

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def files(self) -> str:
        return f"{self.root}/files"

    @property
    def file_counts(self) -> str:
        return f"{self.root}/file_counts"

    @property
    def file_edges(self) -> str:
        return f"{self.root}/file_edges"

    @property
    def totals(self) -> str:
        return f"{self.root}/issue_counts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _bucket(path_col) -> F.Column:
    return F.pmod(F.xxhash64(path_col), F.lit(BUCKETS)).cast("int")


def annotate_files(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Typed records of whole files with open-time deltas taken inside each file."""
    return annotated_bars(lines, chunk_rows, sequence=[*SERIES, "file_path"])


def file_summaries(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file issue counts and per-file edge rows from annotated records of whole files."""
    no_listing = annotated.sparkSession.createDataFrame([], "path string, length long")
    ledger = issue_ledger_frame(annotated, no_listing)
    counts = ledger.groupBy(*SERIES, "file_path", "issue").agg(F.count(F.lit(1)).alias("count"))
    valid_pos = F.when(~F.col("malformed") & F.col("open_us").isNotNull(), F.col("line_no"))
    edges = annotated.groupBy(*FILE_KEY).agg(
        F.min_by("open_us", valid_pos).alias("first_open_us"),
        F.max_by("open_us", valid_pos).alias("last_open_us"),
        F.first("step_us").alias("step_us"),
        F.count(F.lit(1)).alias("rows_read"),
    )
    return counts, edges


def _latest(df: DataFrame, key: str = "file_path") -> DataFrame:
    """Rows of the newest batch for each key (older versions are superseded)."""
    newest = F.max("batch").over(Window.partitionBy(key))
    return df.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest")


def cross_file_findings(edges: DataFrame) -> DataFrame:
    """Sequence findings of each file's first valid record against earlier files of its series."""
    order = Window.partitionBy(*SERIES).orderBy("year", "month", "part", "file_name", "file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    firsts = edges.withColumn("_prev", F.last("last_open_us", ignorenulls=True).over(order)).select(
        *SERIES, "file_path", "step_us",
        F.lit(False).alias("malformed"),
        (F.col("first_open_us") - F.col("_prev")).alias("delta_us"),
    )
    keys = ["timestamp_decrease", "timestamp_duplicate", "timestamp_step_mismatch", "timestamp_gap", "timestamp_overlap"]
    return record_findings(firsts, keys, keep=[*SERIES, "file_path"]).groupBy(*SERIES, "issue").agg(
        F.count(F.lit(1)).alias("count")
    )


def totals_from_state(spark: SparkSession, state: StreamState, extracted_files: DataFrame) -> DataFrame:
    """Issue counts per series and issue key from the stored per-file summaries."""
    edges = _latest(spark.read.parquet(state.file_edges))
    latest = edges.select("file_path", "batch")
    counts = spark.read.parquet(state.file_counts).join(latest, ["file_path", "batch"])
    attrs = bar_file_columns(F.col("path"))
    empty = (
        extracted_files.where(attrs["is_bar_file"] & (F.col("length") == 0))
        .select(*[attrs[k].alias(k) for k in SERIES])
        .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("count"))
        .withColumn("issue", F.lit("empty_file"))
    )
    all_counts = (
        counts.select(*SERIES, "issue", "count")
        .unionByName(cross_file_findings(edges).select(*SERIES, "issue", "count"))
        .unionByName(empty.select(*SERIES, "issue", "count"))
        .groupBy(*SERIES, "issue").agg(F.sum("count").cast("long").alias("count"))
    )
    rows_read = edges.groupBy(*SERIES).agg(F.sum("rows_read").cast("long").alias("rows_read"))
    return (
        all_counts.join(rows_read, SERIES, "left")
        .withColumn("rows_read", F.coalesce("rows_read", F.lit(0)).cast("long"))
        .withColumn("pct", F.round(F.lit(100.0) * F.col("count") / F.greatest(F.col("rows_read"), F.lit(1)), 6))
        .select(*SERIES, "issue", "count", "rows_read", "pct")
    )


def _handler(state: StreamState, extracted_files: DataFrame, chunk_rows: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select("file_path", "line_no", "line").withColumn("bucket", _bucket(F.col("file_path")))
        landed.write.mode("overwrite").partitionBy("bucket").parquet(f"{state.lines}/batch={batch_id}")
        mine = spark.read.parquet(f"{state.lines}/batch={batch_id}")
        # Also files that have brought no record yet, such as a header alone.
        mine.select("file_path", "bucket").distinct().write.mode("overwrite").parquet(f"{state.files}/batch={batch_id}")
        touched = spark.read.parquet(f"{state.files}/batch={batch_id}")
        # Files seen by an earlier batch are re-read whole from stored lines; a file
        # landing for the first time is audited from this batch's lines alone.
        seen = spark.read.parquet(state.files).where(F.col("batch") != batch_id).select("file_path").distinct()
        again = touched.join(seen, "file_path", "left_semi")
        buckets = [r["bucket"] for r in again.select("bucket").distinct().collect()]  # at most BUCKETS ints
        lines = mine.join(again.select("file_path"), "file_path", "left_anti").select("file_path", "line_no", "line")
        if buckets:
            stored = (
                spark.read.parquet(state.lines)
                .where(F.col("bucket").isin(buckets))
                .join(again.select("file_path"), "file_path", "left_semi")
                .select("file_path", "line_no", "line")
            )
            lines = lines.unionByName(stored)
        # A micro-batch's touched files are bounded; both summaries read the same records.
        annotated = annotate_files(lines, chunk_rows).select(*SUMMARISED).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts, edges = file_summaries(annotated)
            # The edges come first: they scan the records once and so store them. The counts scan them
            # twice at the same time, and each scan would type all records again if none were stored yet.
            # The batch id is the folder's partition value, read back as column ``batch``.
            edges.write.mode("overwrite").parquet(f"{state.file_edges}/batch={batch_id}")
            counts.write.mode("overwrite").parquet(f"{state.file_counts}/batch={batch_id}")
        finally:
            annotated.unpersist()
        totals_from_state(spark, state, extracted_files).write.mode("overwrite").parquet(state.totals)

    return handle


def run_issue_count_stream(
    spark: SparkSession,
    landed_lines: DataFrame,
    extracted_files: DataFrame,
    state_dir: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    available_now: bool = True,
):
    """Start (or resume) the running audit over a streaming DataFrame of landed bar lines.

    ``landed_lines`` needs ``file_path``, ``line_no`` and ``line``. With
    ``available_now`` the query consumes what has landed and stops; otherwise it
    keeps running. Returns the streaming query; the totals are at
    ``StreamState(state_dir).totals``.
    """
    prepare(spark)
    state = StreamState(state_dir)
    writer = (
        landed_lines.writeStream.foreachBatch(_handler(state, extracted_files, chunk_rows))
        .option("checkpointLocation", state.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def running_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest running totals written by the stream."""
    return spark.read.parquet(StreamState(state_dir).totals)
