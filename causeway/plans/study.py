"""Shared inputs of the study jobs: the current person-month table and the analysis panel.

Both are written once per Spark application and data folder, then read back by
every job that needs them, the way a data team keeps a prepared table instead
of rebuilding it in every report.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from causeway.functions.codes import band_label
from causeway.operators.ingest import current_person_months, dealt_by_person, quarantine, valid_records
from causeway.operators.panel import analysis_panel
from causeway.session import collect_small, write_table
from causeway.sources.survey import SurveyTables

_LOCK = threading.RLock()
_WRITTEN: dict[tuple, DataFrame] = {}


def _tag(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    app = spark.sparkContext.applicationId
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return app, digest


def _memo(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    app, digest = _tag(spark, data_dir)
    key = (app, digest, name)
    with _LOCK:
        if key not in _WRITTEN:
            _WRITTEN[key] = write_table(build(), spark, f"{name}_{digest}")
        return _WRITTEN[key]


def tables(spark: SparkSession, data_dir: str) -> SurveyTables:
    return SurveyTables(spark, data_dir)


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written current person-month table of ``data_dir``."""
    t = tables(spark, data_dir)
    return _memo(spark, data_dir, "current_person_months", lambda: current_person_months(t.person_months()))


def current_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current person-months, dealt out by person."""
    current = current_table(spark, data_dir)
    return dealt_by_person(current, current.count())


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written quarantine table of invalid delivered rows."""
    t = tables(spark, data_dir)
    return _memo(spark, data_dir, "quarantine", lambda: quarantine(t.person_months()))


def treated_codes(spark: SparkSession, data_dir: str) -> list[int]:
    """State codes whose role is 'treated' in the state lookup."""
    rows = collect_small(tables(spark, data_dir).state_codes().where(F.col("role") == "treated"))
    return sorted(int(r["state_code"]) for r in rows)


def panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written analysis panel of ``data_dir``.

    It is built from the deliveries in one pass: finding the current rows deals them out by person, as the panel needs them.
    """
    t = tables(spark, data_dir)

    def build():
        raw = t.person_months()
        return analysis_panel(
            current_person_months(raw),
            t.state_codes(),
            t.policy_calendar(),
            treated_codes(spark, data_dir),
            persons=valid_records(raw),
        )

    return _memo(spark, data_dir, "analysis_panel", build)


def bands(spark: SparkSession, data_dir: str, dimension: str) -> list[tuple[int, int, str]]:
    """``(lo, hi, label)`` of one band dimension, in ascending ``lo`` order."""
    rows = collect_small(tables(spark, data_dir).code_bands().where(F.col("dimension") == dimension))
    return sorted(((int(r["lo"]), int(r["hi"]), r["label"]) for r in rows), key=lambda b: (b[0], b[1]))


def education_band(spark: SparkSession, data_dir: str, col: str = "eeducate"):
    """Column: the education band label of ``col`` (null outside every band)."""
    return band_label(col, bands(spark, data_dir, "education"))
