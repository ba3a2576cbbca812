"""Mixing document sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: A source's shuffled documents are summed in so many parts, so that no source is one task.
PARTS_BITS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, source_col: str, size_col: str, weights: Sequence[float], repeats: int) -> DataFrame:
    """(source, source_size, target): the share of the total size that each source gets.

    Sources in code point order, null last, take ``weights`` in turn. Shares follow the
    weights, but stop at ``repeats`` times a source's size, and the excess goes to the others
    by weight. That is min(cap, level * weight) at the level where the shares use up the
    total. One row per source is all that the windows here see.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sized.groupBy(F.col(source_col).alias("source"))
        .agg(F.sum(size_col).alias("source_size"))
        .withColumn("turn", turn)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * repeats)
        .withColumn("level", left / weight_left)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    sized: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    weights: Sequence[float] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Say how often each document enters the mix, and when (weighted fair queueing).

    Each source queues its documents in a shuffled order fixed by ``seed``, again from the
    start when it runs out. A document's virtual finish time is the source's words up to and
    including it, divided by the source's target; the targets add up to the budget, so the
    budget ends at time 1. Documents enter whole: the one that crosses the end enters if more
    than half of it fits. A source thus misses its target by half a document at most.

    Returns ``sized`` with source_size, target, copies (0 to ``repeats``) and finish (of the
    first copy; each further copy comes source_size / target later). Null sources are one
    source; documents without words never enter; columns of those names are replaced. Reruns
    agree, rows alike in id and size being interchangeable.
    """
    added = ("source_size", "target", "copies", "finish")
    rows = sized.drop(*[c for c in added if c not in (id_col, source_col, size_col)])
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    keyed = rows.withColumns({"__key": key, "__part": F.shiftrightunsigned(key, 64 - PARTS_BITS)})
    parts = keyed.groupBy(F.col(source_col).alias("__source"), F.col("__part").alias("__of")).agg(F.sum(size_col).alias("__size"))
    earlier = Window.partitionBy("__source").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__size").over(earlier), F.lit(0))).drop("__size")
    targets = source_targets(sized, source_col, size_col, weights, repeats)
    parts = parts.join(targets, F.col("__source").eqNullSafe(F.col("source"))).drop("source")

    in_part = Window.partitionBy(source_col, "__part").orderBy("__key", id_col, size_col).rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("__before") + F.col("__within")
    passes = F.floor((F.col("target") - end + F.col(size_col) / 2) / F.col("source_size")) + 1
    return (
        keyed.withColumn("__within", F.sum(size_col).over(in_part))
        .join(parts, F.col(source_col).eqNullSafe(F.col("__source")) & (F.col("__part") == F.col("__of")))
        .withColumn("copies", F.when(F.col(size_col) > 0, F.greatest(F.lit(0), F.least(F.lit(repeats), passes))).otherwise(0).cast("int"))
        .withColumn("finish", F.try_divide(end, "target"))
        .drop("__key", "__part", "__within", "__source", "__of", "__before")
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per copy, sorted by virtual finish time over all sources.

    Expects the columns that ``mix_sources`` adds and drops them again.
    """
    step = F.col("source_size") / F.col("target")
    copies = mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    ordered = copies.withColumn("finish", F.col("finish") + F.col("__copy") * step).orderBy("finish")
    return ordered.drop("source_size", "target", "copies", "finish", "__copy")
