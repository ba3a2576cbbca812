"""Checksum status of archives as archives and sidecars land, in either order.

Each micro-batch of landed files (``path``, ``length``, ``content``) is reduced
next to the scan to digests: an archive row keeps its length and SHA-256, a
sidecar row its first token; the bytes themselves are never stored or
shuffled. The archive paths a batch touches (an archive, or the archive a
sidecar describes) get their status recomputed from all stored digests of
those paths, and the new statuses are written as the batch's updates, so a
sidecar that lands after its archive emits an updated status. The current
state is the newest update per archive.

Writes of batch ``id`` overwrite folders named by ``id``, so a replayed batch
never duplicates updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeaudit.operators.checksums import HEX64, checksum_status, first_token, sidecar_text
from tapeaudit.session import prepare

SUFFIX = ".CHECKSUM"


def blob_digests(blobs: DataFrame) -> DataFrame:
    """Archive and sidecar rows reduced to digests, keyed by the archive path they concern."""
    is_zip = F.lower(F.col("path")).endswith(".zip")
    is_side = F.col("path").endswith(SUFFIX)
    token = first_token(sidecar_text(F.col("content")))
    return blobs.where(is_zip | is_side).select(
        F.when(is_zip, F.col("path")).otherwise(F.expr(f"substring(path, 1, length(path) - {len(SUFFIX)})")).alias("zip_path"),
        F.when(is_zip, F.lit("archive")).otherwise(F.lit("sidecar")).alias("kind"),
        F.when(is_zip, F.col("length")).alias("length"),
        F.when(is_zip & (F.col("length") > 0), F.sha2(F.col("content"), 256)).alias("actual"),
        F.when(is_side, F.col("path")).alias("checksum_path"),
        F.when(is_side & token.rlike(HEX64), F.lower(token)).alias("expected"),
        F.when(is_side, token.rlike(HEX64)).alias("token_ok"),
    )


def statuses(digests: DataFrame, checksum_enabled: bool = True) -> DataFrame:
    """Status of every archive present in ``digests`` (sidecars without archive give none)."""
    archives = digests.where(F.col("kind") == "archive").select("zip_path", "length", "actual")
    sidecars = digests.where(F.col("kind") == "sidecar").select("zip_path", "checksum_path", "expected", "token_ok")
    joined = archives.join(sidecars, "zip_path", "left")
    status = checksum_status(
        F.col("length"), F.col("checksum_path").isNotNull(), F.col("token_ok"), F.col("expected"), F.col("actual"),
        checksum_enabled,
    )
    expected = F.col("expected") if checksum_enabled else F.lit(None).cast("string")
    return joined.select("zip_path", status.alias("status"), expected.alias("expected"), "actual")


def _handler(state_dir: str, checksum_enabled: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        blob_digests(batch).write.mode("overwrite").parquet(f"{state_dir}/digests/batch={batch_id}")
        touched = spark.read.parquet(f"{state_dir}/digests/batch={batch_id}").select("zip_path").distinct()
        stored = spark.read.parquet(f"{state_dir}/digests").drop("batch").join(touched, "zip_path", "left_semi")
        statuses(stored, checksum_enabled).write.mode("overwrite").parquet(f"{state_dir}/updates/batch={batch_id}")

    return handle


def run_checksum_stream(
    spark: SparkSession,
    landed_blobs: DataFrame,
    state_dir: str,
    checksum_enabled: bool = True,
    available_now: bool = True,
):
    """Start (or resume) status tracking over a streaming DataFrame of landed files.

    ``landed_blobs`` needs ``path``, ``length`` and ``content`` (for example a
    ``binaryFile`` stream over the landing area). Returns the streaming query.
    """
    prepare(spark)
    writer = landed_blobs.writeStream.foreachBatch(_handler(state_dir, checksum_enabled)).option(
        "checkpointLocation", f"{state_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def status_updates(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every status update emitted so far, with the batch that emitted it."""
    return spark.read.parquet(f"{state_dir}/updates")


def current_statuses(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest status of each archive."""
    updates = status_updates(spark, state_dir)
    newest = F.max("batch").over(Window.partitionBy("zip_path"))
    return (
        updates.withColumn("_newest", newest)
        .where(F.col("batch") == F.col("_newest"))
        .select("zip_path", "status", "expected", "actual")
    )
