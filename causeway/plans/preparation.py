"""Jobs that turn raw deliveries into the current table and the analysis panel, and profile them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from causeway.operators.describe import describe_numeric, profile_columns
from causeway.operators.ingest import delivery_quality
from causeway.operators.panel import person_summary, with_event_time, with_person_windows
from causeway.plans.study import current_by_person, current_table, panel_table, quarantine_table, tables

NUMERIC_SURVEY_COLUMNS = [
    "spanel", "epppnum", "swave", "srefmon", "rhcalyr", "rhcalmn", "tfipsst", "esex", "wpfinwgt",
    "tage", "eeducate", "rmesr",
]


def ingest_survey_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current person-month table: valid rows, one per person-month, latest revision wins.

    Invalid rows are written to the quarantine table as a side product.
    """
    quarantine_table(spark, data_dir)
    return current_table(spark, data_dir)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered rows that fail validation, with the first rule each breaks."""
    return quarantine_table(spark, data_dir)


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file: rows, re-sent rows, records, superseded and invalid records, spans."""
    return delivery_quality(tables(spark, data_dir).person_months(), current_table(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its type and non-null count, of the raw delivery table."""
    return profile_columns(tables(spark, data_dir).person_months())


def describe_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of the numeric survey columns, over all raw rows."""
    return describe_numeric(tables(spark, data_dir).person_months(), NUMERIC_SURVEY_COLUMNS)


def birth_reference_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current person-month: months since the birth and the reference month around it."""
    derived = with_person_windows(with_event_time(current_by_person(spark, data_dir)))
    return derived.select(
        "rec_id", "date", "birth_date", "birth", "birth_seen", "ref_month_ns", "ref_month"
    )


def person_end_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: dense id, month count, last month and the rounded weight in it."""
    return person_summary(current_table(spark, data_dir))


def build_analysis_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis panel, written as a table: ids, event time, state, exposure and outcome."""
    return panel_table(spark, data_dir)


# Reference SQL (DuckDB) for the preparation jobs, over views named after the tables.
# They state the same results declaratively and serve as test oracles.

CURRENT_PERSON_MONTHS_CTE = r"""
trimmed AS (
  SELECT * REPLACE (regexp_replace(ssuid, '^\s+|\s+$', '', 'g') AS ssuid) FROM person_months
), normalised AS (
  SELECT * REPLACE (CASE WHEN length(ssuid) >= 12 THEN ssuid ELSE lpad(ssuid, 12, '0') END AS ssuid) FROM trimmed
), checked AS (
  SELECT *,
         CASE WHEN NOT coalesce(regexp_full_match(ssuid, '[0-9]{12}'), false) THEN 'bad_ssuid'
              WHEN coalesce(swave < 1, true) THEN 'bad_wave'
              WHEN NOT coalesce(srefmon BETWEEN 1 AND 4, false) THEN 'bad_refmon'
              WHEN NOT coalesce(rhcalmn BETWEEN 1 AND 12, false) THEN 'bad_month' END AS reason
  FROM normalised
), current_pm AS (
  SELECT * EXCLUDE (reason, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY spanel, ssuid, epppnum, swave, srefmon
                                 ORDER BY delivered_at DESC, rec_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM checked WHERE reason IS NULL)
  ) WHERE rn = 1
)"""

CURRENT_PERSON_MONTHS_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + "\nSELECT * FROM current_pm"

QUARANTINE_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + """
SELECT DISTINCT rec_id, source_file, reason FROM checked WHERE reason IS NOT NULL"""

DELIVERY_QUALITY_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + """,
per_file AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT rec_id) AS records,
         min(make_date(CAST(rhcalyr AS INT), CAST(rhcalmn AS INT), 1)) AS first_month,
         max(make_date(CAST(rhcalyr AS INT), CAST(rhcalmn AS INT), 1)) AS last_month,
         min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
  FROM person_months GROUP BY source_file
), distinct_rows AS (SELECT DISTINCT * FROM checked),
flags AS (
  SELECT d.source_file, count(*) AS n_distinct,
         sum(CASE WHEN d.reason IS NULL AND c.rec_id IS NULL THEN 1 ELSE 0 END) AS superseded,
         sum(CASE WHEN d.reason IS NOT NULL THEN 1 ELSE 0 END) AS invalid
  FROM distinct_rows d LEFT JOIN (SELECT DISTINCT rec_id FROM current_pm) c ON d.rec_id = c.rec_id
  GROUP BY d.source_file
)
SELECT p.source_file, p.rows, p.rows - f.n_distinct AS resent_rows, p.records,
       CAST(f.superseded AS BIGINT) AS superseded, CAST(f.invalid AS BIGINT) AS invalid,
       p.first_month, p.last_month, p.first_delivered, p.last_delivered
FROM per_file p JOIN flags f USING (source_file)"""

PROFILE_COLUMNS_SQL = """
SELECT position, column_name, data_type, non_null, rows FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count({name}) AS non_null, count(*) AS rows FROM person_months"
    for i, (name, kind) in enumerate(
        [
            ("rec_id", "bigint"), ("ssuid", "string"), ("spanel", "bigint"), ("epppnum", "bigint"),
            ("swave", "tinyint"), ("srefmon", "tinyint"), ("rhcalyr", "bigint"), ("rhcalmn", "tinyint"),
            ("tfipsst", "tinyint"), ("esex", "tinyint"), ("wpfinwgt", "double"), ("tage", "tinyint"),
            ("eeducate", "tinyint"), ("rmesr", "tinyint"), ("birth_month", "string"),
            ("source_file", "string"), ("delivered_at", "timestamp"),
        ]
    )
) + "\n)"

DESCRIBE_NUMERIC_SQL = """
WITH long AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM person_months WHERE {c} IS NOT NULL"
    for c in NUMERIC_SURVEY_COLUMNS
) + """
)
SELECT column_name, count(*) AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM long GROUP BY column_name"""

BIRTH_PARSE_CTE = r"""
dated AS (
  SELECT *, make_date(CAST(rhcalyr AS INT), CAST(rhcalmn AS INT), 1) AS date,
         regexp_replace(birth_month, '^\s+|\s+$', '', 'g') AS _bm
  FROM current_pm
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(_bm, '[0-9]{4}-[0-9]{1,2}(-[0-9]{1,2})?')
              AND CAST(regexp_extract(_bm, '^[0-9]{4}-([0-9]{1,2})', 1) AS INT) BETWEEN 1 AND 12
              AND (regexp_extract(_bm, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})$', 1) = ''
                   OR try_strptime(_bm, '%Y-%m-%d') IS NOT NULL)
         THEN make_date(CAST(substr(_bm, 1, 4) AS INT),
                        CAST(regexp_extract(_bm, '^[0-9]{4}-([0-9]{1,2})', 1) AS INT), 1) END AS birth_date
  FROM dated
), evented AS (
  SELECT *, CAST((year(date) - year(birth_date)) * 12 + month(date) - month(birth_date) AS INT) AS birth FROM parsed
), windowed AS (
  SELECT *,
    CAST(max(CASE WHEN birth = 0 THEN 1 ELSE 0 END) OVER person AS INT) AS birth_seen,
    min(CASE WHEN birth > 0 THEN birth END) OVER person AS _first_after,
    CAST(row_number() OVER (PARTITION BY spanel, ssuid, epppnum ORDER BY swave, srefmon, rec_id) AS INT) AS months,
    count(*) OVER person AS n_months,
    max(date) OVER person AS end_date
  FROM evented
  WINDOW person AS (PARTITION BY spanel, ssuid, epppnum)
), referenced AS (
  SELECT *,
    CAST(CASE WHEN birth_seen = 0 THEN _first_after END AS INT) AS ref_month_ns,
    round_even(max(CASE WHEN date = end_date THEN wpfinwgt END) OVER (PARTITION BY spanel, ssuid, epppnum), 0) AS end_weight
  FROM windowed
), derived AS (
  SELECT *,
    CAST(CASE WHEN birth = 0 THEN 1 WHEN birth_seen = 0 AND birth = ref_month_ns THEN 1 END AS INT) AS ref_month,
    dense_rank() OVER (ORDER BY spanel, ssuid, epppnum) AS person_id
  FROM referenced
)"""

BIRTH_REFERENCE_MONTHS_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + "," + BIRTH_PARSE_CTE + """
SELECT rec_id, date, birth_date, birth, birth_seen, ref_month_ns, ref_month FROM derived"""

PERSON_END_WEIGHT_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + "," + BIRTH_PARSE_CTE + """
SELECT DISTINCT person_id, spanel, ssuid, epppnum, n_months, end_date, end_weight FROM derived"""

ANALYSIS_PANEL_CTE = CURRENT_PERSON_MONTHS_CTE + "," + BIRTH_PARSE_CTE + """,
treated_states AS (SELECT state_code FROM state_codes WHERE role = 'treated'),
starts AS (SELECT state_code, min(date_trunc('month', start_date)) AS start FROM policy_calendar GROUP BY state_code),
panel AS (
  SELECT d.rec_id, d.person_id, d.spanel, d.ssuid, d.epppnum, d.swave, d.srefmon, d.months, d.date,
         d.tfipsst, s.state_name AS state, d.tage, d.eeducate, d.esex, d.wpfinwgt, d.rmesr,
         CAST(CASE WHEN d.rmesr = -1 THEN NULL WHEN d.rmesr BETWEEN 1 AND 7 THEN 1 ELSE 0 END AS INT) AS rm_lfp,
         d.birth_date, d.birth, d.birth_seen, d.ref_month_ns, d.ref_month, d.end_date, d.end_weight,
         CAST(CASE WHEN p.start IS NOT NULL AND d.birth_date >= p.start THEN 1 ELSE 0 END AS INT) AS post_policy,
         CAST(CASE WHEN d.tfipsst IN (SELECT state_code FROM treated_states)
                        AND p.start IS NOT NULL AND d.birth_date >= p.start THEN 1 ELSE 0 END AS INT) AS treated
  FROM derived d
  LEFT JOIN state_codes s ON CAST(d.tfipsst AS INT) = s.state_code
  LEFT JOIN starts p ON CAST(d.tfipsst AS INT) = p.state_code
  WHERE s.state_name IS NOT NULL AND NOT (d.rmesr = -1)
)"""

ANALYSIS_PANEL_SQL = "WITH " + ANALYSIS_PANEL_CTE + "\nSELECT * FROM panel"
