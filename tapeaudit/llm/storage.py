"""Session settings for whole texts, and written tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tapeaudit.session import prepare, scratch_path

#: Documents that Python workers hold at once. Spark's default of 10,000 suits short rows.
TEXTS_PER_BATCH = 1000


def text_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that keep workers small while they handle whole documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return prepare(spark)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: whatever is built on the result survives lost executors
    without computing ``df`` again. Each call takes a fresh folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"llm-{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
