"""Declared schemas and readers for survey delivery tables.

Every reader passes an explicit schema, so a delivery never changes the types
downstream code sees and no job is spent on schema inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per person and reference month, as delivered.
PERSON_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType()),
        T.StructField("ssuid", T.StringType()),
        T.StructField("spanel", T.LongType()),
        T.StructField("epppnum", T.LongType()),
        T.StructField("swave", T.ByteType()),
        T.StructField("srefmon", T.ByteType()),
        T.StructField("rhcalyr", T.LongType()),
        T.StructField("rhcalmn", T.ByteType()),
        T.StructField("tfipsst", T.ByteType()),
        T.StructField("esex", T.ByteType()),
        T.StructField("wpfinwgt", T.DoubleType()),
        T.StructField("tage", T.ByteType()),
        T.StructField("eeducate", T.ByteType()),
        T.StructField("rmesr", T.ByteType()),
        T.StructField("birth_month", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)
PERSON_MONTH_COLUMNS = [f.name for f in PERSON_MONTH_SCHEMA.fields]

POLICY_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.IntegerType()),
        T.StructField("program", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

STATE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.IntegerType()),
        T.StructField("abbr", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

CODE_BAND_SCHEMA = T.StructType(
    [
        T.StructField("band_id", T.IntegerType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("lo", T.IntegerType()),
        T.StructField("hi", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)


def read_person_months(spark: SparkSession, path: str) -> DataFrame:
    """Read person-month extract files (a file, a folder or a glob) with the declared schema."""
    return spark.read.schema(PERSON_MONTH_SCHEMA).parquet(path)


@dataclass(frozen=True)
class SurveyTables:
    """The survey tables stored as ``<name>.parquet`` under one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def person_months(self) -> DataFrame:
        return read_person_months(self.spark, self.path("person_months"))

    def policy_calendar(self) -> DataFrame:
        return self.spark.read.schema(POLICY_CALENDAR_SCHEMA).parquet(self.path("policy_calendar"))

    def state_codes(self) -> DataFrame:
        return self.spark.read.schema(STATE_CODE_SCHEMA).parquet(self.path("state_codes"))

    def code_bands(self) -> DataFrame:
        return self.spark.read.schema(CODE_BAND_SCHEMA).parquet(self.path("code_bands"))
