"""Session settings the engine relies on, applied to a session it is handed."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results: UTC instants, microsecond Parquet
# timestamps (not INT96), and runtime re-planning for skew and small tables.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the engine depends on and return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _local_workers_import_package(spark)
    return spark


def _local_workers_import_package(spark: SparkSession) -> None:
    """In local mode, let Python workers import this package from where the driver does.

    Local workers run on the driver's machine, so the package folder is valid
    for them too. On a cluster the package is shipped with ``--py-files`` or
    installed on the executors instead.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join(p for p in [root, current] if p)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and durable job state.

    Uses ``spark.checkpoint.dir`` as the cluster sets it. Only when it is unset
    in a local session (tests, a laptop) a fresh folder is taken and registered;
    on a cluster an unset setting is an error, since executors and the driver
    must share the folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder on shared storage")
    path = tempfile.mkdtemp(prefix="tapeaudit-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for a job's written state."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name) if "://" not in base else f"{base.rstrip('/')}/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    For tables that a job reads several times: they are computed once, and lost executors
    don't cause them to be computed again.
    """
    path = scratch_path(df.sparkSession, f"{name}/{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str):
    """Read one Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
