"""The stored current person-month table, kept as one part for each delivery batch.

A batch is written beside what is stored and never changes it. A part counts once Spark has marked it as complete, so a job
may stop anywhere: a part cut short is ignored, and the batch is written again on restart. Readers take the latest record
of each person-month over all parts, which makes a part written twice harmless. Now and then the parts are
written together as one. A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causeway.operators.ingest import PERSON_KEY, current_person_months, latest_per_key, with_reason
from causeway.session import shared_dir, small, table_path
from causeway.sources.survey import PERSON_MONTH_COLUMNS, PERSON_MONTH_SCHEMA

# Parts after which they are written together as one.
PARTS = 16


@dataclass
class PartTable:
    """Numbered parts under ``path``; column ``part`` of the rows holds the number."""

    spark: SparkSession
    path: str

    def parts(self) -> list[str]:
        """Folders of the complete parts that count, oldest first: the last full one and those after it."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        marks = files.globStatus(folder.suffix("/*/_SUCCESS"))
        names = sorted(mark.getPath().getParent().getName() for mark in marks)
        full = [i for i, name in enumerate(names) if "-full-" in name]
        return [f"{self.path}/{name}" for name in names[full[-1] if full else 0 :]]

    def append(self, rows: DataFrame, kind: str = "batch") -> DataFrame:
        """Write ``rows`` as the next part and read them back."""
        parts = self.parts()
        number = int(parts[-1].rsplit("/", 1)[1].split("-")[0]) + 1 if parts else 0
        path = f"{self.path}/{number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        writer = rows.withColumn("part", F.lit(number).cast("long")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)
        return self.spark.read.parquet(path)

    def read(self) -> DataFrame | None:
        """Rows of all parts that count; None before the first one."""
        parts = self.parts()
        return self.spark.read.parquet(*parts) if parts else None


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that agree with one of ``keys`` in all of its columns; a missing value matches a missing one."""
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys.columns]
    return rows.join(keys.toDF(*[f"_{k}" for k in keys.columns]), reduce(and_, same), "left_semi")


@dataclass
class CurrentStore:
    """A current person-month table at ``path``."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> PartTable:
        return PartTable(self.spark, self.path.rstrip("/"))

    @property
    def quarantine_path(self) -> str:
        return self.path.rstrip("/") + "_quarantine"

    def records(self) -> DataFrame:
        """Every stored record, superseded ones included."""
        stored = self.table.read()
        return self.spark.createDataFrame([], PERSON_MONTH_SCHEMA) if stored is None else stored.select(*PERSON_MONTH_COLUMNS)

    def current(self, waves: DataFrame | None = None) -> DataFrame:
        """The latest record of each person-month, of all or of those in ``waves``, which has some columns of their key and few rows."""
        records = self.records()
        rows = records.count()
        if waves is not None:
            records = matching(records, small(waves))
        return latest_per_key(records, rows).select(*PERSON_MONTH_COLUMNS)

    def current_of(self, persons: DataFrame) -> DataFrame:
        """The latest record of each person-month of the persons with the given keys.

        The keys are dealt out together with the records, so that these are shuffled once. Other survey panels are left out before.
        """
        records = self.records()
        rows = records.count()
        records = matching(records, small(persons.select("spanel").distinct()))
        named = persons.select(*PERSON_KEY, F.lit(True).alias("_wanted"))
        latest = latest_per_key(records.unionByName(named, allowMissingColumns=True), rows)
        wanted = F.max("_wanted").over(Window.partitionBy(*PERSON_KEY))
        # Every stored record has a wave; the keys have none.
        return latest.withColumn("_wanted", wanted).where("_wanted and swave is not null").select(*PERSON_MONTH_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).dropDuplicates(["rec_id"]).select(
            "rec_id", "source_file", "reason"
        )

    def merge(self, batch: DataFrame, batch_id: str) -> DataFrame:
        """Store one batch of raw delivered rows; returns the keys of the persons in it."""
        checked = with_reason(batch)
        (
            checked.where(F.col("reason").isNotNull())
            .select("rec_id", "source_file", "reason")
            .dropDuplicates(["rec_id"])
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.quarantine_path)
        )
        added = self.table.append(current_person_months(batch))
        if len(self.table.parts()) > PARTS:
            self.table.append(self.current(), "full")
        return added.select(*PERSON_KEY).distinct()


def stored_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of a stored table in the cluster's shared folder, one for each data folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return table_path(spark, f"{name}_{digest}")


def store_for(spark: SparkSession, name: str, data_dir: str) -> CurrentStore:
    """The store of a data folder in the cluster's shared folder (``spark.checkpoint.dir``)."""
    shared_dir(spark)
    return CurrentStore(spark, stored_path(spark, name, data_dir))
