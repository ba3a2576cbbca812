"""One-minute price bars that stay right while trade files land, however late (Structured Streaming).

A trade can be delivered repeatedly, and the copy that counts, the first by file and line, may land
last. So bars can't just grow. Each micro-batch

1. stores its trades by blocks of ids and finds, for its own ids only, which copy counts now,
2. stores what that adds to single days and takes from them,
3. builds the bars of the touched minutes anew from the stored trades of their days.

Only the id blocks and days that a batch touches are read back. Every folder ends in the batch's
number and is overwritten if the batch runs again, and no batch looks at later ones. So a restart
neither loses nor doubles a trade, and no trade is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeaudit.operators.trade_checks import MARKET, first_of_each
from tapeaudit.schema import INTERVAL_STEP_US
from tapeaudit.session import prepare
from tapeaudit.sources.trades import load_trades

MINUTE_US, DAY_US = INTERVAL_STEP_US["1m"], INTERVAL_STEP_US["1d"]
#: Ids that are stored together; a symbol's neighbouring trades land in few buckets.
BLOCK_BITS, BUCKETS = 20, 256
VALUES = ["time_us", "price", "qty"]
PLACE = ["file_path", "line_no"]
BARS = (
    "market string, symbol string, open_us long, open double, high double, low double, close double, "
    "volume double, quote_volume double, trades long, batch long"
)


def minute_bars(trades: DataFrame) -> DataFrame:
    """One bar per market, symbol and UTC minute with a trade; ``trades`` holds each trade once."""
    order = F.struct("time_us", "trade_id")
    minute = (F.col("time_us") - F.pmod("time_us", F.lit(MINUTE_US))).alias("open_us")
    return trades.groupBy(*MARKET, minute).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.sum("qty").alias("volume"), F.sum(F.col("price") * F.col("qty")).alias("quote_volume"), F.count("*").alias("trades"),
    )


def _store(rows: DataFrame, folder: str, key: str, batch_id: int) -> list[int]:
    """Write a batch's rows below ``folder`` by ``key``, replacing an earlier try; return the keys touched."""
    writer = rows.withColumn("batch", F.lit(batch_id)).repartition(key).write.partitionBy(key, "batch").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)
    return [row[key] for row in rows.select(key).distinct().collect()]


def _stored(spark: SparkSession, folder: str, key: str, values: list[int], batch_id: int) -> DataFrame:
    paths = [f"{folder}/{key}={value}" for value in values]
    return spark.read.option("basePath", folder).parquet(*paths).where(F.col("batch") <= batch_id)


def _handler(state_dir: str):
    ids, days, bars = f"{state_dir}/ids", f"{state_dir}/days", f"{state_dir}/bars"

    def no_bars(spark: SparkSession, batch_id: int) -> None:
        spark.createDataFrame([], BARS).drop("batch").write.mode("overwrite").parquet(f"{bars}/batch={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64(*MARKET, F.shiftright("trade_id", BLOCK_BITS)), F.lit(BUCKETS)).cast("int")
        landed = first_of_each(load_trades(batch), "trade_id", VALUES, [*VALUES, *PLACE]).withColumn("bucket", bucket).persist()
        buckets = _store(landed, ids, "bucket", batch_id)
        landed.unpersist()
        if not buckets:
            return no_bars(spark, batch_id)

        known = _stored(spark, ids, "bucket", buckets, batch_id)
        mine = known.where(F.col("batch") == batch_id).select(*MARKET, "trade_id")
        copy, place = F.struct(*VALUES, *PLACE), F.struct(*PLACE)
        counting = known.join(mine, [*MARKET, "trade_id"], "left_semi").groupBy(*MARKET, "trade_id").agg(
            F.min_by(copy, place).alias("now"), F.min_by(copy, F.when(F.col("batch") < batch_id, place)).alias("before")
        )
        changed = counting.where(~F.col("now").eqNullSafe(F.col("before")))
        both = F.array(F.struct(F.lit(1).alias("change"), F.col("now").alias("copy")), F.struct(F.lit(-1).alias("change"), F.col("before").alias("copy")))
        changes = changed.select(*MARKET, "trade_id", F.inline(both)).where("copy is not null").select(*MARKET, "trade_id", "change", "copy.*")
        changes = changes.withColumn("day", F.floor(F.col("time_us") / DAY_US).cast("int")).persist()
        touched_days = _store(changes, days, "day", batch_id)
        changes.unpersist()
        if not touched_days:
            return no_bars(spark, batch_id)

        stored = _stored(spark, days, "day", touched_days, batch_id)
        open_us = F.col("time_us") - F.pmod("time_us", F.lit(MINUTE_US))
        minutes = stored.where(F.col("batch") == batch_id).select(*MARKET, open_us.alias("open_us")).distinct()
        around = stored.withColumn("open_us", open_us).join(minutes, [*MARKET, "open_us"], "left_semi")
        left = around.groupBy(*MARKET, "trade_id", *VALUES, *PLACE).agg(F.sum("change").alias("times")).where("times > 0")
        # A minute can lose its only trade; its bar then has no trades.
        renewed = minutes.join(minute_bars(left), [*MARKET, "open_us"], "left").fillna(0, ["trades"])
        renewed.write.mode("overwrite").parquet(f"{bars}/batch={batch_id}")

    return handle


def run_trade_bar_stream(spark: SparkSession, landed_lines: DataFrame, state_dir: str, available_now: bool = True):
    """Start (or resume) the bars over a streaming DataFrame of landed trade lines.

    ``landed_lines`` needs ``file_path``, ``line_no`` and ``line``. With ``available_now`` the query
    consumes what has landed and stops; otherwise it keeps running. Returns the streaming query.
    """
    prepare(spark)
    writer = landed_lines.writeStream.foreachBatch(_handler(state_dir)).option("checkpointLocation", f"{state_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bar_updates(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every bar given out so far with its batch; ``trades`` is 0 where a bar was taken back."""
    return spark.read.schema(BARS).parquet(f"{state_dir}/bars")


def current_bars(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest bar of each minute."""
    newest = Window.partitionBy(*MARKET, "open_us").orderBy(F.desc("batch"))
    latest = bar_updates(spark, state_dir).withColumn("age", F.row_number().over(newest)).where("age = 1 and trades > 0")
    return latest.drop("age", "batch")
