"""Exact deduplication that holds up when a few texts make up much of a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tapeaudit.llm.storage import written


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 10_000) -> DataFrame:
    """Group equal texts and choose the row that stays in each group.

    Texts are equal if identical after lower-casing A-Z; null counts as empty. The row with
    the largest id stays; of rows that share that id and text, exactly one.

    A Misra-Gries summary with ``counters`` counters finds every digest that more than
    2 / ``counters`` of all rows carry. Those are counted exactly, and the verified winners,
    ``counters`` rows at most, are broadcast: their copies are settled where they are read.
    All other groups are smaller and meet in an ordinary shuffle.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row; an
    empty table gives none. Null ids lose to others. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col).cast("binary")).alias("digest"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "digests")
    winners = F.broadcast(_frequent(rows, counters))

    group = Window.partitionBy("digest")
    last, size = F.max(F.struct("doc_id", "row")), F.count("*")
    rare = rows.join(winners, "digest", "left_anti").select("*", last.over(group).alias("last"), size.over(group).alias("group_size"))
    grouped = rows.join(winners, "digest").unionByName(rare)
    return grouped.select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 10_000) -> DataFrame:
    """``docs`` with all its columns, but only the row of each group that ``mark_copies`` keeps.

    Of rows alike in id and text, any one stays.
    """
    kept = mark_copies(docs, id_col, text_col, counters).where("kept").select(F.col("doc_id").alias("__id"), F.unhex("text_sha256").alias("__kept"))
    marked = docs.withColumn("__digest", text_digest(F.col(text_col).cast("binary")))
    same = (F.col("__digest") == F.col("__kept")) & F.col(id_col).eqNullSafe(F.col("__id"))
    return marked.join(kept, same, "left_semi").dropDuplicates(["__digest"]).drop("__digest")


@F.arrow_udf(returnType=BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of texts (as bytes) with A-Z lower-cased; null counts as empty."""
    return pa.array([hashlib.sha256((text or b"").lower()).digest() for text in texts.to_pylist()], pa.binary())


def _frequent(rows: DataFrame, counters: int) -> DataFrame:
    """(digest, last, group_size) of the digests that carry a large share of all rows."""
    n = rows.count()

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for frame in frames:
            counts = counts.add(frame["digest"].value_counts(), fill_value=0)
            if len(counts) > counters:
                counts -= np.partition(counts.to_numpy(), -counters - 1)[-counters - 1]
                counts = counts[counts > 0]
        yield pd.DataFrame({"digest": counts.index, "low": counts.to_numpy("int64")})

    # A summary misses at most 1 / counters of the rows it has seen, and so does their sum.
    summaries = rows.select("digest").mapInPandas(summarise, "digest binary, low long")
    candidates = summaries.groupBy("digest").agg(F.sum("low").alias("low")).where(F.col("low") > n / counters)
    found = rows.join(F.broadcast(candidates), "digest", "left_semi")
    return found.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
