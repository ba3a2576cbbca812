"""Previous value in arrival order, computed without gathering a sequence into one task.

A sequence (a bar series, a symbol's trades) can hold a large share of all rows,
so a plain ``Window.partitionBy(sequence)`` would send it to one task. Instead the
rows are sliced by ``(file_path, chunk)`` (the partitioning the scan already
has), the previous value is found inside each slice with a running window, and
a per-slice table (one row per slice, ordered by arrival within the sequence)
carries the value across slice boundaries. Only that small table is windowed per
sequence, and it is co-partitioned with the rows before joining back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_KEY = ["file_path", "chunk"]


def previous_in_order(
    df: DataFrame,
    value: str,
    sequence: list[str],
    file_order: list[str],
    position: str = "line_no",
    out: str = "prev",
    ignore_nulls: bool = True,
) -> DataFrame:
    """Add ``out``: the ``value`` of the nearest earlier row of the same sequence.

    Rows are ordered by ``file_order`` (which must end in a unique file key), then
    the chunk, then ``position`` within the file. With ``ignore_nulls`` the nearest
    earlier non-null value is taken; otherwise the value of the immediately
    preceding row, null or not. ``df`` must carry ``file_path`` and ``chunk``.
    """
    inside = Window.partitionBy(*SLICE_KEY).orderBy(position)
    if ignore_nulls:
        prev_in = F.last(value, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
        last_of_slice = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(position)))
    else:
        prev_in = F.lag(value, 1).over(inside)
        last_of_slice = F.max_by(F.col(value), F.col(position))
    df = df.withColumn("_prev_in", prev_in).withColumn(
        "_first_in", F.row_number().over(inside) == 1
    )
    slices = df.groupBy(*SLICE_KEY, *sequence, *[c for c in file_order if c not in SLICE_KEY]).agg(
        last_of_slice.alias("_last")
    )
    across = Window.partitionBy(*sequence).orderBy(*file_order, "chunk")
    carried = (
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
        if ignore_nulls
        else F.lag("_last", 1).over(across)
    )
    slices = slices.withColumn("_prev_before", carried).select(*SLICE_KEY, "_prev_before").repartition(*SLICE_KEY)
    joined = df.join(slices, SLICE_KEY)
    if ignore_nulls:
        prev = F.coalesce(F.col("_prev_in"), F.col("_prev_before"))
    else:
        prev = F.when(F.col("_first_in"), F.col("_prev_before")).otherwise(F.col("_prev_in"))
    return joined.withColumn(out, prev).drop("_prev_in", "_prev_before", "_first_in")


def has_previous_row(df: DataFrame, sequence: list[str], file_order: list[str], position: str = "line_no", out: str = "has_prev") -> DataFrame:
    """Add ``out``: whether any earlier row exists in the same sequence."""
    marked = df.withColumn("_one", F.lit(1))
    marked = previous_in_order(marked, "_one", sequence, file_order, position, "_p", ignore_nulls=True)
    return marked.withColumn(out, F.col("_p").isNotNull()).drop("_one", "_p")


def number_in_order(df: DataFrame, file_order: list[str], position: str = "line_no", out: str = "seq") -> DataFrame:
    """Add ``out``: a 1-based row number over ``df`` in arrival order.

    Rows are numbered inside each (file, chunk) slice, and each slice is offset by
    the row counts of the slices before it (a running sum over the per-slice table,
    one row per slice), so no task ever holds more than a slice of rows.
    """
    inside = Window.partitionBy(*SLICE_KEY).orderBy(position)
    df = df.withColumn("_rn", F.row_number().over(inside))
    slices = df.groupBy(*SLICE_KEY, *[c for c in file_order if c not in SLICE_KEY]).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*file_order, "chunk").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        slices.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select(*SLICE_KEY, "_offset")
        .repartition(*SLICE_KEY)
    )
    return df.join(slices, SLICE_KEY).withColumn(out, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_rn", "_offset")
