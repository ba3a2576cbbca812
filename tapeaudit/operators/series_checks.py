"""Checks that hold bars against each other: across series, neighbours, editions and symbols.

All take bars of any files, monthly or daily. Nothing is repaired; every check reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.functions.paths import bar_file_columns, step_us
from tapeaudit.operators.audit import SERIES, of_one_day
from tapeaudit.operators.bar_table import DAY_US, VALUES, judged_records
from tapeaudit.operators.timeline import latest_earlier, running_sums, with_neighbours
from tapeaudit.session import written
from tapeaudit.sources.lines import DEFAULT_CHUNK_ROWS

#: Bars of a regular series in one slice of time.
SLICE_BARS = 1 << 16


def exchange_outages(bars: DataFrame, share: float = 0.5) -> DataFrame:
    """Spans in which at least two series of a market, and ``share`` of its running ones, lack bars at once.

    ``bars`` has one row per series and open time. Only traded prices (dataset ``klines``) of
    intervals with a fixed length count. A series runs from its first bar to the end of its last one.
    ``stopped`` is the largest number of series that stood still at the same time.
    """
    series = ["market", "symbol", "interval"]
    step = F.col("step_us")
    traded = bars.where("dataset = 'klines'").select(*series, "open_us", step_us(F.col("interval")).alias("step_us")).where(step.isNotNull())
    traded = written(traded, "traded-bars")
    # Backwards in time, the next bar is the latest one before.
    backwards = traded.withColumns({"back": -F.col("open_us"), "slice": -F.floor(F.col("open_us") / (step * SLICE_BARS))})
    gaps = latest_earlier(backwards, series, ["back"], "open_us", "next_us").where(F.col("next_us") > F.col("open_us") + step)
    spans = gaps.select("market", (F.col("open_us") + step).alias("from_us"), F.col("next_us").alias("to_us"), F.lit(1).alias("stopped"), F.lit(0).alias("running"))
    lives = traded.groupBy(*series).agg(F.min("open_us").alias("from_us"), F.max(F.col("open_us") + step).alias("to_us"))
    spans = spans.unionByName(lives.select("market", "from_us", "to_us", F.lit(0).alias("stopped"), F.lit(1).alias("running")))

    begin = F.struct(F.col("from_us").alias("time_us"), "stopped", "running")
    end = F.struct(F.col("to_us").alias("time_us"), (-F.col("stopped")).alias("stopped"), (-F.col("running")).alias("running"))
    changes = spans.select("market", F.inline(F.array(begin, end))).groupBy("market", "time_us").agg(F.sum("stopped").alias("stopped"), F.sum("running").alias("running"))
    changes = written(changes, "series-changes")
    moments = running_sums(changes.withColumn("slice", F.floor(F.col("time_us") / DAY_US)), ["market"], ["time_us"], ["stopped", "running"])
    moments = written(moments, "series-moments")

    down = moments.withColumn("down", (F.col("stopped") >= 2) & (F.col("stopped") >= share * F.col("running")))
    followed = latest_earlier(down, ["market"], ["time_us"], "down", "was_down").withColumn("was_down", F.coalesce("was_down", F.lit(False)))
    # The moment at which an outage ends still belongs to it here.
    touched = followed.where("down or was_down").withColumn("begins", F.when(~F.col("was_down"), F.col("time_us")))
    placed = latest_earlier(touched, ["market"], ["time_us"], "begins", "began").withColumn("start_us", F.coalesce("begins", "began"))
    return placed.groupBy("market", "start_us").agg(F.max("time_us").alias("end_us"), F.max(F.when(F.col("down"), F.col("stopped"))).alias("stopped"))


def price_spikes(bars: DataFrame, limit: float = 0.1, reach: int = 5) -> DataFrame:
    """Bars whose high or low lies off the typical price around them by more than ``limit`` times that price.

    ``typical`` is the median close of the ``reach`` bars on each side, fewer at the ends of a series,
    without the bar itself. ``bars`` has one row per series and open time.
    """
    length = F.coalesce(step_us(F.col("interval")), F.lit(31 * DAY_US)) * SLICE_BARS
    sliced = bars.select(*SERIES, "open_us", "high", "low", "close", F.floor(F.col("open_us") / length).alias("slice"))
    near = with_neighbours(written(sliced, "sliced-bars"), SERIES, "open_us", "close", reach).withColumn("around", F.array_sort(F.concat("before", "after"))).where(F.size("around") > 0)
    n = F.size("around")
    middle = (F.get("around", F.floor((n - 1) / 2).cast("int")) + F.get("around", F.floor(n / 2).cast("int"))) / 2
    off = limit * F.abs("typical")
    far = (F.col("high") > F.col("typical") + off) | (F.col("low") < F.col("typical") - off)
    return near.withColumn("typical", middle).where(far).select(*SERIES, "open_us", "high", "low", "close", "typical")


def monthly_vs_daily_archives(lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Bars in which the monthly and the daily edition of a series disagree.

    Compared are the UTC days for which a daily file exists while a monthly file covers their month. Of
    several bars of an edition with the same open time, the one in the last file counts.
    """
    attributes = bar_file_columns(F.col("file_path"), daily=True)
    day = F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:-part[0-9]+)?\.[^.]*$", 1).try_cast("date")
    files = lines.select("file_path").distinct().where(attributes["is_bar_file"]).select(*[attributes[k].alias(k) for k in [*SERIES, "year", "month", "file_name"]])
    monthly = files.where(~of_one_day(F.col("file_name"))).select(*SERIES, "year", "month").distinct()
    days = files.where(of_one_day(F.col("file_name"))).join(monthly, [*SERIES, "year", "month"]).select(*SERIES, day.alias("day")).distinct()

    date = F.when(F.col("daily"), F.regexp_extract("file_path", r"-([0-9]{2})(?:-part[0-9]+)?\.[^.]*$", 1))
    order = F.struct("year", "month", date, "part", "file_path", "row_no")
    bars = judged_records(lines, chunk_rows).where("reason is null").withColumn("day", F.to_date(F.timestamp_micros("open_us")))
    editions = bars.join(days, [*SERIES, "day"]).groupBy(*SERIES, "open_us").agg(
        F.max_by(F.struct(*VALUES), F.when(~F.col("daily"), order)).alias("monthly"), F.max_by(F.struct(*VALUES), F.when(F.col("daily"), order)).alias("daily")
    )
    both = F.col("monthly").isNotNull() & F.col("daily").isNotNull()
    changed = F.array_compact(F.array(*[F.when(both & ~F.col(f"monthly.{name}").eqNullSafe(F.col(f"daily.{name}")), F.lit(name)) for name in VALUES]))
    difference = F.when(F.col("daily").isNull(), "monthly_only").when(F.col("monthly").isNull(), "daily_only").when(F.size("fields") > 0, "changed")
    return editions.withColumn("fields", changed).withColumn("difference", difference).where("difference is not null").select(*SERIES, "open_us", "difference", "fields")


def misfiled_series(lines: DataFrame, share: float = 0.5, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Files of which at least ``share`` of the different bars also stand in files of another symbol.

    Bars are the same if their open time, prices and volume are equal; bars without volume don't count. The
    bars don't tell whose they are, so the files of both symbols can be listed.
    """
    kind = ["market", "dataset", "interval"]
    bar = [*kind, "open_us", "open", "high", "low", "close", "volume"]
    held = judged_records(lines, chunk_rows).where("reason is null and volume > 0").select(*bar, "symbol", "file_path").distinct()
    held = written(held, "held-bars")
    sizes = held.groupBy("file_path").agg(F.count("*").alias("bars"))
    # Few bars are held by two symbols, and only these are joined with each other.
    contested = held.groupBy(*bar).agg(F.min("symbol").alias("first"), F.max("symbol").alias("last")).where("first <> last").select(*bar)
    doubtful = held.join(contested, bar)
    others = doubtful.select(*bar, F.col("symbol").alias("other_symbol")).distinct()
    pairs = doubtful.join(others, bar).where("symbol <> other_symbol").groupBy("file_path", "symbol", "other_symbol").agg(F.count("*").alias("shared"))
    return pairs.join(sizes, "file_path").where(F.col("shared") >= share * F.col("bars")).select("file_path", "symbol", "other_symbol", "bars", "shared")
