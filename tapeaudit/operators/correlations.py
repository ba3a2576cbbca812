"""Correlation of returns between the symbols of a market.

All pairs of n symbols over t times take n * n * t steps, which only matrix products do fast.
So every series is packed into one row per slice of time, symbols are dealt into blocks, and each
two blocks meet once per slice. Only sums leave a meeting, one row per pair of symbols.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.functions.paths import step_us
from tapeaudit.session import written

#: Bars of a regular series in one slice of time.
SLICE_BARS = 1 << 14
#: Symbols in one block, about.
BLOCK_SYMBOLS = 128
#: Times that are held as a full matrix at once.
TIMES = 4096

GROUP = ["market", "interval"]
PAIR = [*GROUP, "symbol_a", "symbol_b"]
SUMS = ["returns", "a", "b", "aa", "bb", "ab"]
RANGES = ["low_a", "high_a", "low_b", "high_b"]


def bar_returns(bars: DataFrame) -> DataFrame:
    """Close over the close exactly one step earlier, minus 1, for traded prices of intervals with a fixed length.

    ``bars`` has one row per series and open time. There is no return if the earlier bar is missing,
    closed at 0, or the result is not finite.
    """
    series = ["market", "symbol", "interval"]
    step = step_us(F.col("interval"))
    traded = written(bars.where((F.col("dataset") == "klines") & step.isNotNull()).select(*series, "open_us", "close"), "traded-closes")
    earlier = traded.where("close <> 0").select(*series, (F.col("open_us") + step).alias("open_us"), F.col("close").alias("earlier"))
    change = F.try_divide("close", "earlier") - 1
    finite = ~F.isnan("change") & (F.abs("change") < float("inf"))
    return traded.join(earlier, [*series, "open_us"]).select(*series, "open_us", change.alias("change")).where(finite)


def symbol_correlations(bars: DataFrame, least: int = 30) -> DataFrame:
    """Pearson correlation of the returns of each two symbols at their common open times.

    Only series of one market and interval are compared, and only pairs with at least ``least``
    common times are returned. The correlation is null if a side's returns are all equal there.
    """
    length = step_us(F.col("interval")) * SLICE_BARS
    sliced = bar_returns(bars).withColumn("slice", F.floor(F.col("open_us") / length))
    packed = sliced.groupBy(*GROUP, "symbol", "slice").agg(F.collect_list("open_us").alias("times"), F.collect_list("change").alias("changes"))
    packed = written(packed, "packed-returns")
    blocks = packed.groupBy(*GROUP).agg(F.ceil(F.count_distinct("symbol") / BLOCK_SYMBOLS).cast("int").alias("blocks"))
    dealt = packed.join(blocks, GROUP).withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks").cast("int"))
    meetings = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *GROUP, "slice", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "symbol", "times", "changes"
    )
    schema = "market string, interval string, symbol_a string, symbol_b string, returns long, " + ", ".join(f"{name} double" for name in [*SUMS[1:], *RANGES])
    parts = meetings.groupBy(*GROUP, "slice", "first", "second").applyInArrow(_pair_sums, schema)
    lows, highs = [F.min(name).alias(name) for name in RANGES if "low" in name], [F.max(name).alias(name) for name in RANGES if "high" in name]
    pairs = parts.groupBy(*PAIR).agg(*[F.sum(name).alias(name) for name in SUMS], *lows, *highs).where(F.col("returns") >= least)

    n = F.col("returns")
    spread = F.sqrt(n * F.col("aa") - F.col("a") * F.col("a")) * F.sqrt(n * F.col("bb") - F.col("b") * F.col("b"))
    correlation = F.try_divide(n * F.col("ab") - F.col("a") * F.col("b"), spread)
    varies = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pairs.select(*PAIR, "returns", F.when(varies & ~F.isnan(correlation), within).alias("correlation"))


def _pair_sums(table: pa.Table) -> pa.Table:
    """Sums over the common times of each pair of symbols, and the range of both sides' returns.

    A range is worked out only where the sums leave open whether all returns are equal; elsewhere
    it is endless.
    """
    order = np.argsort(np.array(table["symbol"].to_pylist(), object), kind="stable")
    table = table.take(pa.array(order))
    count = table.num_rows
    sizes = [len(times) for times in table["times"]]
    owner = np.repeat(np.arange(count), sizes)
    times = table["times"].combine_chunks().flatten().to_numpy()
    changes = table["changes"].combine_chunks().flatten().to_numpy()
    _, place, held = np.unique(times, return_inverse=True, return_counts=True)
    shared = held[place] > 1
    place = np.unique(place[shared], return_inverse=True)[1]
    by_time = np.argsort(place, kind="stable")
    owner, changes, place = owner[shared][by_time], changes[shared][by_time], place[by_time]

    n, a, aa, ab = np.zeros((4, count, count))
    low, high = np.full((count, count), np.inf), np.full((count, count), -np.inf)
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, TIMES):
        part = slice(*np.searchsorted(place, [start, start + TIMES]))
        present, change = np.zeros((2, count, TIMES))
        present[owner[part], place[part] - start] = 1
        change[owner[part], place[part] - start] = changes[part]
        common, total, squares = present @ present.T, change @ present.T, (change * change) @ present.T
        n, a, aa, ab = n + common, a + total, aa + squares, ab + change @ change.T
        varied = common * squares - total * total > 1e-9 * common * squares
        low[varied], high[varied] = -np.inf, np.inf
        still = (common > 0) & (squares == 0)
        low[still], high[still] = np.minimum(low[still], 0), np.maximum(high[still], 0)
        for i, j in np.argwhere((common > 0) & (squares > 0) & ~varied & (high < np.inf)):
            own = change[i, (present[i] * present[j]) > 0]
            low[i, j], high[i, j] = min(low[i, j], own.min()), max(high[i, j], own.max())

    block = table["block"].to_numpy()
    across = block[:, None] != block if table["first"][0] != table["second"][0] else np.True_
    i, j = np.nonzero(np.triu((n > 0) & across, 1))
    symbols = table["symbol"].combine_chunks()
    values = {"returns": n[i, j].astype(np.int64), "a": a[i, j], "b": a[j, i], "aa": aa[i, j], "bb": aa[j, i], "ab": ab[i, j]}
    ranges = {"low_a": low[i, j], "high_a": high[i, j], "low_b": low[j, i], "high_b": high[j, i]}
    return pa.table({
        **{name: pa.array([table[name][0].as_py()] * len(i), pa.string()) for name in GROUP},
        "symbol_a": symbols.take(pa.array(i)), "symbol_b": symbols.take(pa.array(j)), **values, **ranges,
    })
