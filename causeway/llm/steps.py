"""Shared steps of the text operators: Arrow scans, written intermediate tables, group counts."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from causeway.session import table_path


BATCH_BYTES = 2**23


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a string column; null stays null."""
    return F.col(column).cast("binary")


def scan(df: DataFrame, rows_of: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Map Arrow batches to Arrow batches.

    ``rows_of`` gets an iterator over batches, each a dict of column lists, and yields dicts of column
    lists with the columns of ``schema``. It is called once per task, so it may keep state between batches.
    Batches of long texts are split, as Python lists take several times the memory of Arrow columns.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = df.sparkSession
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in _parts(batch))
        columns = ({name: part.column(i).to_pylist() for i, name in enumerate(part.schema.names)} for part in parts)
        for out in rows_of(columns):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)
        _release_memory()

    return df.mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about BATCH_BYTES; an empty batch is one part."""
    rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, BATCH_BYTES))
    return (batch.slice(at, rows) for at in range(0, max(batch.num_rows, 1), rows))


def _release_memory() -> None:
    """Give freed memory back to the system; a worker that waits for its next task would keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, which cuts its lineage.

    A lost executor then costs the tasks it ran, not the jobs before them.
    """
    spark: SparkSession = df.sparkSession
    path = table_path(spark, f"llm/{name}-{uuid.uuid4().hex[:12]}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """As ``written``, in one bucket for each shuffle partition, so that joins by ``key`` shuffle only the other side."""
    spark, table = df.sparkSession, f"{name.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = table_path(spark, f"llm/{table}")
    df.repartition(buckets, key).write.option("compression", "zstd").option("path", path).bucketBy(buckets, key).saveAsTable(table)
    return spark.table(table)


def groups_for(amount: int, per_group: int) -> int:
    """How many groups keep each at about ``per_group``; grows with the data, so that a group doesn't."""
    return max(1, -(-int(amount) // per_group))
