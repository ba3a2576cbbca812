"""Each row's neighbour in the order of an id, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeaudit.llm.storage import written


def with_following(rows: DataFrame, id_col: str) -> DataFrame:
    """Add ``following``: the whole row with the next larger id; after the largest, the smallest.

    ``id_col`` must be unique and not null. Rows are range-partitioned; within a part the
    following row is at hand, and the last one takes the next part's first.
    """
    ranged = rows.withColumn("row", F.struct(*rows.columns)).repartitionByRange(id_col)
    parts = written(ranged.withColumn("part", F.spark_partition_id()), "ranges")
    firsts = parts.groupBy("part").agg(F.min_by("row", id_col).alias("own_first"))
    by_part = Window.orderBy("part")  # one row per part
    after = F.coalesce(F.lead("own_first").over(by_part), F.first("own_first").over(by_part))
    following = F.lead("row").over(Window.partitionBy("part").orderBy(id_col))
    joined = parts.withColumn("inner", following).join(firsts.select("part", after.alias("after")), "part")
    return joined.select(*rows.columns, F.coalesce("inner", "after").alias("following"))
