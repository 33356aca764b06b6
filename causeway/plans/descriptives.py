"""Descriptive jobs over the analysis panel and the current person-month table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causeway.functions.codes import make_month
from causeway.operators.describe import rates_by_dimension, shares_by_dimension
from causeway.operators.ranking import exact_quantiles
from causeway.plans.preparation import ANALYSIS_PANEL_CTE
from causeway.plans.study import bands, current_table, education_band, panel_table, tables
from causeway.session import collect_small, small


def participation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies and shares of the outcome by state and by education band, null levels included."""
    panel = panel_table(spark, data_dir)
    dims = {"state": F.col("state"), "education": education_band(spark, data_dir)}
    return shares_by_dimension(panel, dims, "rm_lfp").select(
        "dimension", "level", "rm_lfp", F.col("n").cast("bigint").alias("n"), "share"
    )


def participation_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, persons and participation rate per state, education band and treatment group."""
    panel = panel_table(spark, data_dir)
    dims = {
        "state": F.col("state"),
        "education": education_band(spark, data_dir),
        "treated": F.col("treated").cast("string"),
    }
    rates = rates_by_dimension(panel, dims, "rm_lfp", "person_id")
    band_order = [label for _, _, label in bands(spark, data_dir, "education")]
    position = F.array_position(F.array(*[F.lit(b) for b in band_order]), F.col("level"))
    sort_key = F.when(
        F.col("dimension") == "education",
        F.when(F.col("level").isNull(), F.lit(len(band_order) + 1)).otherwise(position),
    )
    # The aggregated table has one row per level, so this window is small.
    w = Window.partitionBy("dimension").orderBy(sort_key.asc_nulls_last(), F.col("level").asc_nulls_last())
    # A band keeps its place among all bands, whether or not the others have rows.
    return rates.withColumn("sort_order", F.coalesce(sort_key, F.row_number().over(w)).cast("int")).select(
        "dimension",
        "level",
        "sort_order",
        F.col("n").cast("bigint").alias("n"),
        F.col("persons").cast("bigint").alias("persons"),
        "rate",
    )


def _roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return small(tables(spark, data_dir).state_codes().select(F.col("state_name").alias("state"), "role", "state_code"))


def participation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly participation rate per state with the state's role."""
    panel = panel_table(spark, data_dir)
    agg = panel.groupBy("date", "state").agg(F.count(F.lit(1)).alias("n"), F.avg("rm_lfp").alias("rate"))
    return agg.join(_roles(spark, data_dir), "state", "left").select(
        "date", "state", "role", F.col("n").cast("bigint").alias("n"), "rate"
    )


def treated_vs_control_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treated state's monthly rate beside the pooled control rate, other treated states left out."""
    panel = panel_table(spark, data_dir)
    roles = _roles(spark, data_dir)
    monthly = (
        panel.groupBy("date", "state")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rm_lfp").alias("y"))
        .join(roles, "state")
    )
    control = monthly.where(F.col("role") == "control").groupBy("date").agg(
        F.sum("n").alias("control_n"), F.sum("y").alias("_cy")
    )
    focus = monthly.where(F.col("role") == "treated").select(
        F.col("state").alias("focus_state"), "date", F.col("n").alias("focus_n"), F.col("y").alias("_fy")
    )
    starts = small(tables(spark, data_dir).policy_calendar()).groupBy("state_code").agg(
        F.min("start_date").alias("policy_start")
    )
    treated_states = roles.where(F.col("role") == "treated").join(starts, "state_code", "left").select(
        F.col("state").alias("focus_state"), "policy_start"
    )
    names = sorted(r["focus_state"] for r in collect_small(treated_states.select("focus_state")))
    keys = (
        control.select(F.explode(F.array(*[F.lit(s) for s in names])).alias("focus_state"), "date")
        .union(focus.select("focus_state", "date"))
        .distinct()
    )
    return (
        keys.join(focus, ["focus_state", "date"], "left")
        .join(control, "date", "left")
        .join(F.broadcast(treated_states), "focus_state", "left")
        .select(
            "focus_state",
            "date",
            F.coalesce(F.col("focus_n"), F.lit(0)).cast("bigint").alias("focus_n"),
            (F.col("_fy") / F.col("focus_n")).alias("focus_rate"),
            F.coalesce(F.col("control_n"), F.lit(0)).cast("bigint").alias("control_n"),
            (F.col("_cy") / F.col("control_n")).alias("control_rate"),
            "policy_start",
        )
    )


def state_period_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows by state and post-policy period, split by outcome; both periods always present, empty cells 0."""
    panel = panel_table(spark, data_dir)
    counts = panel.groupBy("state", "post_policy").agg(
        F.sum(F.when(F.col("rm_lfp") == 0, 1).otherwise(0)).alias("n_out"),
        F.sum(F.when(F.col("rm_lfp") == 1, 1).otherwise(0)).alias("n_in"),
    )
    grid = panel.select("state").distinct().withColumn("post_policy", F.explode(F.array(F.lit(0), F.lit(1))))
    return grid.join(counts, ["state", "post_policy"], "left").select(
        "state",
        F.col("post_policy").cast("int").alias("post_policy"),
        F.coalesce(F.col("n_out"), F.lit(0)).cast("bigint").alias("n_out"),
        F.coalesce(F.col("n_in"), F.lit(0)).cast("bigint").alias("n_in"),
    )


def event_time_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participation by months since the birth (−12 to 24), for covered and uncovered mothers."""
    panel = panel_table(spark, data_dir).where(F.col("birth").between(-12, 24))
    rates = panel.groupBy("birth", "treated").agg(F.count(F.lit(1)).alias("n"), F.avg("rm_lfp").alias("rate"))
    persons = panel.select("birth", "treated", "person_id").distinct().groupBy("birth", "treated").agg(
        F.count(F.lit(1)).alias("persons")
    )
    return rates.join(persons, ["birth", "treated"]).select(
        "birth", "treated", F.col("n").cast("bigint").alias("n"), F.col("persons").cast("bigint").alias("persons"), "rate"
    )


WEIGHT_PROBS = [0.025, 0.25, 0.5, 0.75, 0.975]


def weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact linear-interpolated quantiles of the person weight per state."""
    panel = panel_table(spark, data_dir)
    return exact_quantiles(panel, "wpfinwgt", WEIGHT_PROBS, by=["state"]).select(
        "state", "q", F.col("n").cast("bigint").alias("n"), "value"
    )


APPROX_PROBS = [0.1, 0.5, 0.9]


def approx_weight_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate weight quantiles per state and month (rank error at most n/accuracy); n exact."""
    cur = current_table(spark, data_dir).where(F.col("wpfinwgt").isNotNull() & F.col("tfipsst").isNotNull())
    agg = cur.groupBy("tfipsst", make_month("rhcalyr", "rhcalmn").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("wpfinwgt", APPROX_PROBS, accuracy).alias("_vals"),
    )
    return agg.select(
        "tfipsst",
        "date",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in APPROX_PROBS]).alias("q"), F.col("_vals").alias("value"))
        ),
        F.col("n").cast("bigint").alias("n"),
    ).select("tfipsst", "date", "q", "n", "value")


def approx_distinct_persons(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct persons (HyperLogLog++) per state and calendar year."""
    cur = current_table(spark, data_dir)
    person = F.xxhash64("spanel", "ssuid", "epppnum")
    return cur.groupBy("tfipsst", "rhcalyr").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(person, rsd).cast("bigint").alias("persons"),
    )


# Reference SQL (DuckDB) for the descriptive jobs; test oracles over the same tables.

EDUCATION_BAND_CTE = """
edu_bands AS (SELECT lo, hi, label FROM code_bands WHERE dimension = 'education'),
banded AS (
  SELECT p.*, (SELECT b.label FROM edu_bands b WHERE p.eeducate BETWEEN b.lo AND b.hi ORDER BY b.lo LIMIT 1) AS education
  FROM panel p
)"""

PARTICIPATION_COUNTS_SQL = "WITH " + ANALYSIS_PANEL_CTE + "," + EDUCATION_BAND_CTE + """,
stacked AS (
  SELECT 'state' AS dimension, state AS level, rm_lfp FROM banded
  UNION ALL SELECT 'education', education, rm_lfp FROM banded
), counts AS (SELECT dimension, level, rm_lfp, count(*) AS n FROM stacked GROUP BY ALL)
SELECT dimension, level, rm_lfp, n, n / sum(n) OVER (PARTITION BY dimension, level) AS share FROM counts"""

PARTICIPATION_RATES_SQL = "WITH " + ANALYSIS_PANEL_CTE + "," + EDUCATION_BAND_CTE + """,
stacked AS (
  SELECT 'state' AS dimension, state AS level, rm_lfp, person_id, NULL::INT AS band_pos FROM banded
  UNION ALL SELECT 'education', education, rm_lfp, person_id,
         CASE WHEN education IS NULL THEN 1000 ELSE
           (SELECT count(*) FROM edu_bands b2 WHERE b2.lo <= (SELECT min(b.lo) FROM edu_bands b WHERE b.label = banded.education)) END
  FROM banded
  UNION ALL SELECT 'treated', CAST(treated AS VARCHAR), rm_lfp, person_id, NULL FROM banded
), agg AS (
  SELECT dimension, level, min(band_pos) AS band_pos, count(*) AS n, count(DISTINCT person_id) AS persons, avg(rm_lfp) AS rate
  FROM stacked GROUP BY dimension, level
)
SELECT dimension, level,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY band_pos NULLS LAST, level NULLS LAST) AS INT) AS sort_order,
       n, persons, rate
FROM agg"""

PARTICIPATION_TREND_SQL = "WITH " + ANALYSIS_PANEL_CTE + """
SELECT p.date, p.state, s.role, count(*) AS n, avg(p.rm_lfp) AS rate
FROM panel p LEFT JOIN state_codes s ON p.state = s.state_name
GROUP BY p.date, p.state, s.role"""

TREATED_VS_CONTROL_TREND_SQL = "WITH " + ANALYSIS_PANEL_CTE + """,
monthly AS (
  SELECT p.date, p.state, s.role, count(*) AS n, sum(p.rm_lfp) AS y
  FROM panel p JOIN state_codes s ON p.state = s.state_name GROUP BY ALL
), control AS (SELECT date, sum(n) AS control_n, sum(y) AS cy FROM monthly WHERE role = 'control' GROUP BY date),
focus AS (SELECT state AS focus_state, date, n AS focus_n, y AS fy FROM monthly WHERE role = 'treated'),
focus_states AS (
  SELECT s.state_name AS focus_state, min(c.start_date) AS policy_start
  FROM state_codes s LEFT JOIN policy_calendar c ON s.state_code = c.state_code
  WHERE s.role = 'treated' GROUP BY s.state_name
), keys AS (
  SELECT t.focus_state, c.date FROM focus_states t, control c
  UNION SELECT focus_state, date FROM focus
)
SELECT k.focus_state, k.date, coalesce(f.focus_n, 0) AS focus_n, f.fy / f.focus_n AS focus_rate,
       coalesce(c.control_n, 0) AS control_n, c.cy / c.control_n AS control_rate, t.policy_start
FROM keys k LEFT JOIN focus f USING (focus_state, date) LEFT JOIN control c USING (date)
LEFT JOIN focus_states t USING (focus_state)"""

STATE_PERIOD_CROSSTAB_SQL = "WITH " + ANALYSIS_PANEL_CTE + """,
grid AS (SELECT DISTINCT state, pp AS post_policy FROM panel, (VALUES (0), (1)) v(pp))
SELECT g.state, CAST(g.post_policy AS INT) AS post_policy,
       count(p.rec_id) FILTER (WHERE p.rm_lfp = 0) AS n_out,
       count(p.rec_id) FILTER (WHERE p.rm_lfp = 1) AS n_in
FROM grid g LEFT JOIN panel p ON p.state = g.state AND p.post_policy = g.post_policy
GROUP BY g.state, g.post_policy"""

EVENT_TIME_PARTICIPATION_SQL = "WITH " + ANALYSIS_PANEL_CTE + """
SELECT birth, treated, count(*) AS n, count(DISTINCT person_id) AS persons, avg(rm_lfp) AS rate
FROM panel WHERE birth BETWEEN -12 AND 24 GROUP BY birth, treated"""

WEIGHT_QUANTILES_SQL = "WITH " + ANALYSIS_PANEL_CTE + """
SELECT state, q, n, value FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT state, CAST({q} AS DOUBLE) AS q, count(*) AS n, quantile_cont(wpfinwgt, {q}) AS value "
    f"FROM panel WHERE wpfinwgt IS NOT NULL GROUP BY state"
    for q in WEIGHT_PROBS
) + "\n)"
