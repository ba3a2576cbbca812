"""Ordered file sinks: one-header CSV, typed Parquet, and small text reports.

Output order is the arrival order of the rows. It is produced with a range
partitioning on the order key and a per-partition sort, so part files follow each
other in name order and no single task ever holds the whole output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV writer options that keep cell text exactly as given: no trimming, empty cells
# stay empty, quotes doubled, LF line endings.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "header": "false",
}


def _ordered(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_ordered_csv(
    df: DataFrame,
    order: list[str],
    path: str,
    header: list[str],
    partitions: int | None = None,
) -> str:
    """Overwrite ``path`` with the text columns of ``df`` as CSV in ``order``.

    The header travels as the first data row (its order key sorts before every
    row), so the part files, read in name order, form one CSV with exactly one
    header line.
    """
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in order]
    key_types = dict(df.dtypes)
    head_row = spark.range(1).select(
        *[F.lit(None).cast(key_types[k]).alias(k) for k in order],
        *[F.lit(h).alias(c) for h, c in zip(header, data_cols)],
    ).withColumn("_is_header", F.lit(0))
    body = df.select(*order, *data_cols).withColumn("_is_header", F.lit(1))
    # The header row carries flag 0, every data row 1, so it sorts first.
    out = _ordered(head_row.unionByName(body), ["_is_header", *order], partitions).select(*data_cols)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_output(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a folder written by :func:`write_ordered_csv` as string columns.

    Cells are text, so an empty cell reads back as the empty string.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        str(st.getPath().toString())
        for st in fs.listStatus(jvm_path)
        if st.getPath().getName().startswith("part-")
    )
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "lineSep")}
    cells = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns]
    rows = _with_place(spark.read.options(**opts).option("header", "true").schema(schema).csv(parts[0]), cells)
    if len(parts) > 1:
        rest = spark.read.options(**opts).option("header", "false").schema(schema).csv(parts[1:])
        rows = rows.unionByName(_with_place(rest, cells))
    return rows.orderBy("_place").drop("_place")


def _with_place(rows: DataFrame, columns: list) -> DataFrame:
    """``columns`` and where in the written files each row stands.

    Within a block of a file the ids rise with the rows, so the place orders all rows as written.
    """
    place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id())
    return rows.select(*columns, place.alias("_place"))


def read_ordered_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_ordered_parquet`, rows in written order."""
    rows = spark.read.parquet(path)
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    return rows.select("*", place.alias("_place")).orderBy("_place").drop("_place")


def write_ordered_parquet(
    df: DataFrame,
    order: list[str],
    path: str,
    compression: str = "snappy",
    row_group_rows: int = 200_000,
    partitions: int | None = None,
) -> str:
    """Overwrite ``path`` with ``df`` (minus ``order``) as Parquet in ``order``.

    Timestamps are written as microseconds; each row group holds at most
    ``row_group_rows`` rows. An empty result still yields a file with the schema.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    data_cols = [c for c in df.columns if c not in order]
    out = _ordered(df, order, partitions).select(*data_cols)
    (
        out.write.mode("overwrite")
        .option("compression", compression)
        .option("parquet.block.row.count.limit", str(row_group_rows))
        .parquet(path)
    )
    return path


def write_text_lines(spark: SparkSession, lines: list[str], path: str) -> str:
    """Overwrite ``path`` with a small, bounded list of report lines as one text file."""
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "pos int, value string")
    df.coalesce(1).sortWithinPartitions("pos").select("value").write.mode("overwrite").text(path)
    return path
