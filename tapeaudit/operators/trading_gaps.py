"""Gaps in bar series held against the trading status of their symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeaudit.functions.paths import step_us
from tapeaudit.operators.audit import SERIES

COUNTS = ["trading", "halted", "unlisted", "unknown"]


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def _missing_before(time_us: Column) -> Column:
    """How many of a gap's missing bars open before a time; all of them if it is null."""
    steps = F.ceil((time_us - F.col("gap_start_us")) / F.col("step_us"))
    return F.coalesce(F.greatest(F.lit(0), F.least(steps, F.col("missing"))), F.col("missing"))


def gaps_while_trading(gaps: DataFrame, history: DataFrame, documents: DataFrame) -> DataFrame:
    """Split each gap's missing bars by what the symbol did when they should have opened.

    ``trading`` bars are lost data. ``halted`` ones fall into a time with another status,
    ``unlisted`` ones into a time without a listing, and ``unknown`` ones before the market's first
    document. ``gaps`` comes from ``series_gaps``, ``history`` from ``symbol_status_history`` and
    ``documents`` are those that the history counts.

    A gap may lack millions of bars, so they are counted by arithmetic and never listed. A
    symbol's history has one entry per change of status and travels as one array.
    """
    run = F.struct(_micros(F.col("valid_from")).alias("from_us"), _micros(F.col("valid_to")).alias("to_us"), F.col("status").eqNullSafe("TRADING").alias("trades"))
    runs = history.groupBy("market", "symbol").agg(F.collect_list(run).alias("runs")).withColumnRenamed("symbol", "listed_symbol")
    known = documents.groupBy("market").agg(F.min(_micros(F.col("fetched_at"))).alias("known_us"))
    broken = gaps.where("missing > 0").withColumns({"step_us": step_us(F.col("interval")), "listed_symbol": F.upper("symbol")})
    placed = broken.join(known, "market", "left").join(runs, ["market", "listed_symbol"], "left")

    def during(trades: bool) -> Column:
        chosen = F.filter(F.coalesce("runs", F.array().cast(runs.schema["runs"].dataType)), lambda r: r["trades"] == F.lit(trades))
        return F.aggregate(chosen, F.lit(0).cast("long"), lambda total, r: total + _missing_before(r["to_us"]) - _missing_before(r["from_us"]))

    counted = placed.withColumns({"trading": during(True), "halted": during(False), "unknown": _missing_before(F.col("known_us"))})
    rest = F.col("missing") - F.col("trading") - F.col("halted") - F.col("unknown")
    return counted.withColumn("unlisted", rest).select(*SERIES, "file_path", "row_no", "gap_start_us", "gap_end_us", "missing", *COUNTS)
