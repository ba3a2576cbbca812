"""Checks and rollups over typed trades: id sequences, aggregate consistency,
per-minute volume, approximate quantiles and distinct counts.

Sequence checks use the two-level "previous row" scheme of
:mod:`tapeaudit.operators.sequence`, so a symbol holding a large share of all
trades is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.operators.sequence import previous_in_order

SYMBOL = ["market", "symbol"]
# Trades of a symbol follow file name, then line number.
TRADE_FILE_ORDER = ["file_name", "file_path"]


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Rows whose trade id does not follow the previous one by exactly 1."""
    df = trades.where(F.col("trade_id").isNotNull())
    df = previous_in_order(df, "trade_id", SYMBOL, TRADE_FILE_ORDER, "line_no", "prev_id", ignore_nulls=True)
    d = F.col("trade_id") - F.col("prev_id")
    kind = F.when(d > 1, F.lit("gap")).when(d == 0, F.lit("repeat")).when(d < 0, F.lit("decrease"))
    return df.where(F.col("prev_id").isNotNull() & (d != 1)).select(
        "market", "symbol", "file_path", "line_no", kind.alias("kind"), d.alias("delta"),
        F.when(d > 1, d - 1).otherwise(F.lit(0)).cast("long").alias("missing"),
    )


def agg_trade_consistency(agg_trades: DataFrame) -> DataFrame:
    """bad_range, id_not_adjacent and trade_gap findings of aggregate trades."""
    df = previous_in_order(agg_trades, "agg_id", SYMBOL, TRADE_FILE_ORDER, "line_no", "prev_agg", ignore_nulls=False)
    df = previous_in_order(df, "last_trade_id", SYMBOL, TRADE_FILE_ORDER, "line_no", "prev_last", ignore_nulls=False)
    checks = [
        ("bad_range", F.col("first_trade_id") > F.col("last_trade_id")),
        ("id_not_adjacent", F.col("agg_id") != F.col("prev_agg") + 1),
        ("trade_gap", F.col("first_trade_id") != F.col("prev_last") + 1),
    ]
    hits = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(k)) for k, p in checks]))
    return df.select("market", "symbol", "file_path", "line_no", F.explode(hits).alias("issue"))


def trade_volume_by_bar(trades: DataFrame, bucket_us: int = 60_000_000) -> DataFrame:
    """Spot trades rolled up to fixed buckets per symbol (default one minute).

    A trade id repeated within a symbol counts once (the copy with the lowest file
    name and line). The dedupe groups by (symbol, trade id), which spreads a hot
    symbol by id before the per-bucket partial aggregation.
    """
    df = trades.where(
        (F.col("market") == "spot") & F.col("time_us").isNotNull() & F.col("price").isNotNull() & F.col("qty").isNotNull()
    )
    keyed = df.where(F.col("trade_id").isNotNull())
    first = keyed.groupBy("market", "symbol", "trade_id").agg(
        F.min_by(F.struct("time_us", "price", "qty", "is_buyer_maker"), F.struct("file_name", "file_path", "line_no")).alias("t")
    ).select("market", "symbol", "t.*")
    unkeyed = df.where(F.col("trade_id").isNull()).select("market", "symbol", "time_us", "price", "qty", "is_buyer_maker")
    rows = first.unionByName(unkeyed)
    bucket = (F.floor(F.col("time_us") / F.lit(bucket_us)) * F.lit(bucket_us)).cast("long")
    return rows.groupBy("market", "symbol", bucket.alias("bucket_us")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("qty").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("quote_volume"),
        F.coalesce(F.sum(F.when(~F.col("is_buyer_maker"), F.col("qty"))), F.lit(0.0)).alias("taker_buy_volume"),
    )


def approx_trade_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 1%, 50% and 99% price quantiles per symbol and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across partitions, so no group is ever sorted whole.
    """
    df = trades.where(F.col("price").isNotNull() & F.col("time_us").isNotNull())
    month = F.date_format(F.timestamp_micros("time_us"), "yyyy-MM")
    q = F.percentile_approx("price", [0.01, 0.5, 0.99], accuracy)
    return (
        df.groupBy("market", "symbol", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("market", "symbol", "month", "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_trades(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog distinct trade ids per symbol and UTC day."""
    df = trades.where(F.col("trade_id").isNotNull() & F.col("time_us").isNotNull())
    day = F.to_date(F.timestamp_micros("time_us"))
    return df.groupBy("market", "symbol", day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_id", rsd).cast("long").alias("distinct_ids"),
    )
