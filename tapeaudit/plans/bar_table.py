"""Jobs that write the clean bar table and fill its holes from daily archives."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.functions.paths import step_us
from tapeaudit.operators.audit import SERIES, typed_records
from tapeaudit.operators.backfill import backfill_plan, filled_steps
from tapeaudit.operators.bar_table import DAY_US, VALUES, judged_records, one_per_open_time, with_reason
from tapeaudit.operators.checksums import verify_checksums
from tapeaudit.schema import BAR_HEADER
from tapeaudit.session import prepare
from tapeaudit.sources.archives import expand_archives
from tapeaudit.sources.lines import field_count, split_fields


@dataclass
class BarTable:
    """The bars written, and what was left out, with the reason."""

    bars: DataFrame
    rejected: DataFrame


def write_clean_bars(spark: SparkSession, kline_lines: DataFrame, folder: str) -> BarTable:
    """Write one valid bar per series and open time below ``folder``, and the rejected records.

    The lines are typed once; both tables come from that.
    """
    prepare(spark)
    judged = judged_records(kline_lines).withColumn("valid", F.col("reason").isNull())
    judged.write.partitionBy("valid").parquet(f"{folder}/records")
    records = spark.read.schema(judged.schema).parquet(f"{folder}/records")
    one_per_open_time(records.where("valid")).write.parquet(f"{folder}/bars")
    rejected = records.where("not valid").select(*SERIES, "file_path", "row_no", "reason", "text")
    return BarTable(spark.read.parquet(f"{folder}/bars"), rejected)


def backfill_bars(
    spark: SparkSession, extracted_files: DataFrame, kline_lines: DataFrame, archive_blobs: DataFrame, mirror_archives: DataFrame, folder: str
) -> BarTable:
    """Take missing bars from the source's daily archives; write them below ``folder``.

    Only archives that their own sidecar confirms are used. Existing records keep their place
    even if some of their cells are faulty, so a second run with the added bars adds nothing.
    ``rejected`` lists the archives that failed verification or cannot be read.
    """
    prepare(spark)
    filled_steps(kline_lines).write.parquet(f"{folder}/filled")
    filled = spark.read.parquet(f"{folder}/filled")
    backfill_plan(extracted_files, filled, archive_blobs, mirror_archives).where("on_source").write.parquet(f"{folder}/plan")
    plan = spark.read.parquet(f"{folder}/plan").select(*SERIES, "day", F.col("path").alias("archive"))

    sidecar = F.concat(F.col("archive"), F.lit(".CHECKSUM"))
    wanted = plan.select(F.explode(F.array("archive", sidecar)).alias("path"))
    verify_checksums(mirror_archives.join(wanted, "path", "left_semi")).write.parquet(f"{folder}/statuses")
    statuses = spark.read.parquet(f"{folder}/statuses")
    confirmed = statuses.where("status = 'CHECKSUM_OK'").select(F.col("zip_path").alias("path"))
    expand_archives(mirror_archives.join(confirmed, "path", "left_semi")).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    header = (F.col("line_no") == 1) & (F.col("line") == BAR_HEADER)
    fields = {"n_fields": field_count(F.col("line")), "fields": split_fields(F.col("line"))}
    records = lines.where(F.col("error").isNull() & ~header).withColumns(fields).withColumn("malformed", F.col("n_fields") != 12)
    day_start = F.unix_date("day").cast("long") * DAY_US
    valid = (
        with_reason(typed_records(records.join(plan, "archive")))
        .where(F.col("reason").isNull() & F.col("open_us").between(day_start, day_start + DAY_US - 1))
        .withColumn("step_start", F.col("open_us") - F.pmod(F.col("open_us"), step_us(F.col("interval"))))
    )
    last = F.max_by(F.struct("open_us", *VALUES, "archive"), F.struct("part", "line_no")).alias("bar")
    added = valid.join(filled, [*SERIES, "step_start"], "left_anti").groupBy(*SERIES, "step_start").agg(last)
    added.select(*SERIES, "bar.*").write.parquet(f"{folder}/bars")

    failed = statuses.where("status <> 'CHECKSUM_OK'").select(F.col("zip_path").alias("archive"), F.col("status").alias("reason"))
    unreadable = lines.where(F.col("error").isNotNull()).select("archive", F.col("error").alias("reason"))
    return BarTable(spark.read.parquet(f"{folder}/bars"), failed.unionByName(unreadable))
