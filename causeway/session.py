"""Session-level helpers: where written tables go, and checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One id per Python process, so that tables written by different runs never share a folder.
_RUN_ID = uuid.uuid4().hex[:12]

# Lookup tables larger than this are joined normally instead of being broadcast.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder. On a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="causeway-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Folder for a table written by this run."""
    return f"{shared_dir(spark)}/causeway/{_RUN_ID}/{name}"


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet under this run's folder and read it back.

    Reading back cuts the lineage, so later stages and lost executors restart
    from the written files instead of recomputing the whole plan.
    """
    path = table_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup table, after checking its size."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def collect_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> list:
    """Collect a model-sized or lookup-sized result, refusing anything larger."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"result has more than {limit} rows; it is not model-sized")
    return rows
