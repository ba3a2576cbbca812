"""Replace held archives that arrived damaged or were corrected at the source since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.operators.checksums import verify_checksums
from tapeaudit.session import prepare
from tapeaudit.sinks.filesystem import write_files


def refresh_statuses(archive_blobs: DataFrame, mirror_archives: DataFrame) -> DataFrame:
    """What a refresh does with each held archive, and its digest before and after.

    ``source_missing``: the source has no such archive or an empty one. ``current``: both are
    equal. ``unverified``: the source's own sidecar does not confirm its copy. ``refreshed``:
    the source's copy replaces the held one.
    """
    held = archive_blobs.where(F.lower("path").endswith(".zip")).select(
        F.col("path").alias("zip_path"), F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("old_digest")
    )
    source = verify_checksums(mirror_archives).select("zip_path", F.col("status").alias("verified"), "actual")
    status = (
        F.when(F.col("actual").isNull(), "source_missing")
        .when(F.col("actual") == F.col("old_digest"), "current")
        .when(F.col("verified") != "CHECKSUM_OK", "unverified")
        .otherwise("refreshed")
    )
    digest = F.when(F.col("status") == "refreshed", F.col("actual")).otherwise(F.col("old_digest"))
    return held.join(source, "zip_path", "left").withColumn("status", status).select("zip_path", "status", "old_digest", digest.alias("new_digest"))


def refresh_archives(spark: SparkSession, archive_blobs: DataFrame, mirror_archives: DataFrame, landing: str, log: str) -> DataFrame:
    """Write the refreshed archives and their sidecars into the landing area; return the statuses.

    Held copies stay in all other cases. Each file is moved into place once it is whole.
    """
    prepare(spark)
    refresh_statuses(archive_blobs, mirror_archives).write.parquet(log)
    statuses = spark.read.parquet(log)
    both = F.array("zip_path", F.concat("zip_path", F.lit(".CHECKSUM")))
    replaced = statuses.where("status = 'refreshed'").select(F.explode(both).alias("path"))
    write_files(mirror_archives.join(replaced, "path", "left_semi"), landing)
    return statuses
