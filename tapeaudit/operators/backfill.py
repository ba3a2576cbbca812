"""Days on which bar series lack bars, and the daily archives that would fill them."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.functions.paths import step_us
from tapeaudit.operators.audit import SERIES, typed_records
from tapeaudit.operators.bar_table import DAY_US
from tapeaudit.operators.manifest import archive_locations
from tapeaudit.schema import DAILY_INTERVALS
from tapeaudit.sources.inventory import bar_files
from tapeaudit.sources.lines import DEFAULT_CHUNK_ROWS, bar_records


def filled_steps(kline_lines: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """(series, step_start): each step of a day in which a series has a well-formed record."""
    records = typed_records(bar_records(kline_lines, chunk_rows, daily=True))
    start = F.col("open_us") - F.pmod(F.col("open_us"), F.col("step_us"))
    usable = ~F.col("malformed") & F.col("open_us").isNotNull() & F.col("interval").isin(DAILY_INTERVALS)
    return records.where(usable).select(*SERIES, start.alias("step_start")).distinct()


def backfill_plan(
    extracted_files: DataFrame, filled: DataFrame, archive_blobs: DataFrame, mirror_archives: DataFrame
) -> DataFrame:
    """Days with fewer bars than fit, with the day's archive and whether it is held or on the source.

    A series covers every day of each month that one of its monthly files names. ``filled``
    comes from ``filled_steps``. Intervals without daily archives are left out.
    """
    months = bar_files(extracted_files).where(F.col("interval").isin(DAILY_INTERVALS)).select(*SERIES, F.make_date("year", "month", F.lit(1)).alias("first")).distinct()
    days = months.select(*SERIES, F.explode(F.sequence("first", F.last_day("first"))).alias("day"))
    day = F.date_from_unix_date(F.floor(F.col("step_start") / DAY_US).cast("int"))
    present = filled.groupBy(*SERIES, day.alias("day")).agg(F.count("*").alias("present"))
    expected = (F.lit(DAY_US) / step_us(F.col("interval"))).cast("long")
    # No key is ever null on either side. A plain equality would still test that for every record, by its path
    # and time, and then read and shuffle all lines once for the records and once more for their files.
    same_day = reduce(and_, [days[key].eqNullSafe(present[key]) for key in (*SERIES, "day")])
    lacking = (
        days.join(present, same_day, "left")
        .select(*[days[key] for key in (*SERIES, "day")], "present")
        .withColumns({"expected": expected, "present": F.coalesce("present", F.lit(0))})
        .where("present < expected")
        .withColumns({"period": F.lit("daily"), "stamp": F.date_format("day", "yyyy-MM-dd"), "with_checksum": F.lit(False)})
    )
    held = archive_blobs.select("path", F.lit(True).alias("held"))
    on_source = mirror_archives.select("path", F.lit(True).alias("on_source"))
    return (
        archive_locations(lacking)
        .join(held, "path", "left")
        .join(on_source, "path", "left")
        .select(*SERIES, "day", "expected", "present", "path", *[F.coalesce(name, F.lit(False)).alias(name) for name in ("held", "on_source")])
    )
