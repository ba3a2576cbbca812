"""Carry the source's corrected archives through to the bar table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.functions.paths import bar_file_columns
from tapeaudit.operators.audit import SERIES
from tapeaudit.operators.bar_table import VALUES, valid_archive_bars
from tapeaudit.plans.archive_bars import ARCHIVE_PATH
from tapeaudit.plans.refresh import refresh_archives
from tapeaudit.session import prepare
from tapeaudit.sources.archives import expand_archives


@dataclass
class Corrections:
    """Bars that changed, the whole bar table after the run, and archives that cannot be read."""

    changes: DataFrame
    bars: DataFrame
    errors: DataFrame


def apply_corrections(spark: SparkSession, archive_blobs: DataFrame, mirror_archives: DataFrame, folder: str) -> Corrections:
    """Refresh the held archives from the source and compare the bar tables before and after.

    Writes ``landing`` (the replaced archives with their sidecars), ``statuses``, ``bars`` and
    what they are made from below ``folder``. Archives that stay are expanded once for both tables. Of
    several bars of a series with one open time, monthly archives go before daily ones, then the last
    by path, part and line counts.
    """
    prepare(spark)
    statuses = refresh_archives(spark, archive_blobs, mirror_archives, f"{folder}/landing", f"{folder}/statuses")
    stem = F.concat(F.lit("extracted/"), F.regexp_extract("zip_path", ARCHIVE_PATH, 1), F.lit("/"), F.regexp_extract("zip_path", ARCHIVE_PATH, 2), F.lit(".csv"))
    attributes = bar_file_columns(stem, daily=True)
    archives = statuses.where(F.col("zip_path").rlike(ARCHIVE_PATH)).select(
        F.col("zip_path").alias("archive"), *[attributes[name].alias(name) for name in SERIES],
        F.col("zip_path").rlike(r"(?i)/monthly/").alias("monthly"), (F.col("status") == "refreshed").alias("replaced"),
    )
    replaced = archives.where("replaced").select(F.col("archive").alias("path"))
    held = expand_archives(archive_blobs.where(F.col("path").rlike(ARCHIVE_PATH))).withColumn("held", F.lit(True))
    corrected = expand_archives(mirror_archives.join(replaced, "path", "left_semi")).withColumn("held", F.lit(False))
    held.unionByName(corrected).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines").join(archives, "archive")

    order = F.struct("monthly", "archive", "part", "line_no")
    after = ~F.col("held") | ~F.col("replaced")
    bar = F.struct(*VALUES, "archive")
    columns = [*SERIES, "archive", "part", "line_no", "monthly", "replaced", "held", "line"]
    both = valid_archive_bars(lines.select(columns)).groupBy(*SERIES, "open_us").agg(
        F.max_by(bar, F.when(F.col("held"), order)).alias("before"), F.max_by(bar, F.when(after, order)).alias("after")
    )
    both.write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    compared.where("after is not null").select(*SERIES, "open_us", "after.*").write.parquet(f"{folder}/bars")

    same = F.struct(*[F.col(f"before.{name}") for name in VALUES]).eqNullSafe(F.struct(*[F.col(f"after.{name}") for name in VALUES]))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(~same, "changed")
    changes = compared.withColumns({"change": change, "bar": F.coalesce("after", "before")}).where("change is not null")
    errors = lines.where(F.col("error").isNotNull() & after).select("archive", "error")
    return Corrections(changes.select(*SERIES, "open_us", "change", "bar.*"), spark.read.parquet(f"{folder}/bars"), errors)
