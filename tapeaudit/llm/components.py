"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one orderable type).

    ``component`` is the smallest node reachable. Edges with a null end and loops count for
    nothing, so a node without any other edge is missing from the result.

    Alternates the large-star and small-star steps: each hangs a node's neighbours on its
    smallest neighbour, until all trees are one level deep. No step gathers a component;
    the minimum per node combines before its shuffle, and the joins may be split.
    """
    a, b = edges.columns
    pairs = written(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(),
        "edges",
    )
    state = _state(pairs)
    while state[0]:
        pairs = written(_small_star(_large_star(pairs)), "edges")
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select("parent").distinct().select(F.col("parent").alias("node"), F.col("parent").alias("component"))
    return pairs.withColumnRenamed("parent", "component").unionByName(roots)


def _state(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    mark = F.xxhash64("node", "parent").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(mark)).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("parent", "node"))
    lowest = both.groupBy("node").agg(F.min("parent").alias("lowest"))
    larger = both.where("parent > node").join(lowest, "node")
    return larger.select(F.col("parent").alias("node"), F.least("node", "lowest").alias("parent")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("node").agg(F.min("parent").alias("lowest"))
    siblings = pairs.join(lowest, "node").where("parent <> lowest").select(F.col("parent").alias("node"), "lowest")
    return lowest.union(siblings).distinct().withColumnRenamed("lowest", "parent")
