"""Jobs on whole histories of persons: who stays in the panel, spells in the labour force, and the return to it after a birth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from causeway.functions.codes import make_month
from causeway.operators.ingest import PERSON_KEY
from causeway.operators.panel import person_ids
from causeway.plans.preparation import ANALYSIS_PANEL_CTE, CURRENT_PERSON_MONTHS_CTE
from causeway.plans.study import current_by_person, current_table, panel_table, tables
from causeway.session import small


def panel_retention_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons who respond, skip a wave or have left for good, by survey panel, role of their first state and wave.

    Persons become a few events each: a first wave, the wave after their last, and every wave with a response. Running sums
    over the full series of waves turn them into counts.
    """
    roles = small(tables(spark, data_dir).state_codes().select(F.col("state_code").alias("_code"), "role"))
    persons = current_table(spark, data_dir).groupBy(*PERSON_KEY).agg(
        F.min_by("tfipsst", F.struct("swave", "srefmon")).cast("int").alias("_state"),
        F.collect_set(F.col("swave").cast("int")).alias("waves"),
    )
    known = persons.join(roles, F.col("_state") == F.col("_code"), "left").withColumn("role", F.coalesce("role", F.lit("other")))
    events = F.concat(
        F.array(F.struct(F.array_min("waves").alias("swave"), F.lit("joined").alias("what"))),
        F.array(F.struct((F.array_max("waves") + 1).alias("swave"), F.lit("gone").alias("what"))),
        F.transform("waves", lambda w: F.struct(w.alias("swave"), F.lit("responding").alias("what"))),
    )
    counts = known.select("spanel", "role", F.inline(events)).groupBy("spanel", "role", "swave").agg(
        *[F.count_if(F.col("what") == w).alias(w) for w in ("joined", "gone", "responding")]
    )
    spans = known.groupBy("spanel").agg(F.min(F.array_min("waves")).alias("low"), F.max(F.array_max("waves")).alias("high"))
    series = known.select("spanel", "role").distinct().join(spans, "spanel").select("spanel", "role", F.explode(F.sequence("low", "high")).alias("swave"))
    so_far = Window.partitionBy("spanel", "role").orderBy("swave")  # at most one row for each wave of a panel
    filled = series.join(counts, ["spanel", "role", "swave"], "left").fillna(0, ["joined", "gone", "responding"])
    running = filled.withColumns({c: F.sum(c).over(so_far) for c in ("joined", "gone")})
    return running.select(
        "spanel", "role", "swave", "joined", "responding",
        (F.col("joined") - F.col("responding") - F.col("gone")).alias("skipped"), "gone",
        F.try_divide(F.col("responding").cast("double"), F.col("joined").cast("double")).alias("retention"),
    )


def labour_force_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of mothers still out of the labour force by months since a birth, for those who were out in its month.

    A survival curve: persons who leave the panel count as at risk until then. Its rows come from counts by duration.
    """
    birth, working = F.col("birth"), F.col("rm_lfp") == 1
    persons = panel_table(spark, data_dir).where(birth >= 0).groupBy("person_id").agg(
        F.max(F.when(birth == 0, F.col("rm_lfp"))).alias("at_birth"),
        F.max(F.when(birth == 0, F.col("treated"))).alias("treated"),
        F.min(F.when((birth > 0) & working, birth)).alias("back"),
        F.max(birth).alias("last"),
    ).where(F.col("at_birth") == 0)
    counts = persons.groupBy("treated", F.coalesce("back", "last").alias("month")).agg(
        F.count("back").alias("returned"), F.count_if(F.col("back").isNull()).alias("lost")
    )
    series = counts.groupBy("treated").agg(F.explode(F.sequence(F.lit(0), F.max("month"))).alias("month"))
    filled = series.join(counts, ["treated", "month"], "left").fillna(0, ["returned", "lost"])
    later = Window.partitionBy("treated").orderBy(F.desc("month"))  # at most one row for each month of the panel
    at_risk = filled.withColumn("at_risk", F.sum(F.col("returned") + F.col("lost")).over(later))
    stay = F.lit(1.0) - F.col("returned") / F.col("at_risk")
    still_out = F.product(stay).over(Window.partitionBy("treated").orderBy("month"))
    return at_risk.select("treated", "month", "at_risk", "returned", "lost", still_out.alias("still_out"))


def labour_force_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's unbroken stretches in or out of the labour force, and whether their beginning and end were observed."""
    seen = current_by_person(spark, data_dir).where(F.col("rmesr") != -1)
    inside = F.coalesce(F.col("rmesr").between(1, 7), F.lit(False)).cast("int")
    months = seen.groupBy(*PERSON_KEY, make_month("rhcalyr", "rhcalmn").alias("date")).agg(F.max(inside).alias("rm_lfp"))
    person = Window.partitionBy(*PERSON_KEY).orderBy("date")
    follows = F.coalesce(F.lag("date").over(person) == F.add_months("date", -1), F.lit(False))
    marked = months.withColumns({
        "follows": follows,
        "followed": F.coalesce(F.lead("date").over(person) == F.add_months("date", 1), F.lit(False)),
        "starts": (~follows | (F.lag("rm_lfp").over(person) != F.col("rm_lfp"))).cast("int"),
    }).withColumn("spell", F.sum("starts").over(person).cast("int"))
    spells = marked.groupBy(*PERSON_KEY, "spell").agg(
        F.first("rm_lfp").alias("rm_lfp"),
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min_by("follows", "date").alias("start_seen"),
        F.max_by("followed", "date").alias("end_seen"),
    )
    return spells.join(person_ids(current_table(spark, data_dir)), list(PERSON_KEY)).select(
        "person_id", "spell", "rm_lfp", "start_date", "end_date", "months", "start_seen", "end_seen"
    )


# Reference SQL (DuckDB): persons by wave from a join of every person with every wave of their panel.
PANEL_RETENTION_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + """,
person AS (
  SELECT spanel, ssuid, epppnum, arg_min(struct_pack(s := tfipsst), CAST(swave AS INT) * 10 + srefmon).s AS code, min(swave) AS lo, max(swave) AS hi
  FROM current_pm GROUP BY ALL),
roled AS (SELECT p.*, coalesce(s.role, 'other') AS role FROM person p LEFT JOIN state_codes s ON CAST(p.code AS INT) = s.state_code),
wave AS (SELECT spanel, unnest(generate_series(min(lo), max(hi))) AS swave FROM person GROUP BY spanel),
answered AS (SELECT DISTINCT spanel, ssuid, epppnum, swave FROM current_pm),
counted AS (
  SELECT r.spanel, r.role, w.swave, count(*) FILTER (WHERE lo <= w.swave) AS joined, count(a.swave) AS responding,
         count(*) FILTER (WHERE a.swave IS NULL AND lo < w.swave AND hi > w.swave) AS skipped, count(*) FILTER (WHERE hi < w.swave) AS gone
  FROM roled r JOIN wave w USING (spanel) LEFT JOIN answered a ON (a.spanel, a.ssuid, a.epppnum, a.swave) = (r.spanel, r.ssuid, r.epppnum, w.swave)
  GROUP BY ALL)
SELECT *, responding / nullif(joined, 0) AS retention FROM counted"""

# Reference SQL (DuckDB): the product of the curve as a sum of logarithms, 0 once all have returned.
RETURN_CURVE_SQL = "WITH " + ANALYSIS_PANEL_CTE + """,
person AS (
  SELECT person_id, max(treated) FILTER (WHERE birth = 0) AS treated, min(birth) FILTER (WHERE birth > 0 AND rm_lfp = 1) AS back, max(birth) AS last
  FROM panel WHERE birth >= 0 GROUP BY person_id HAVING max(rm_lfp) FILTER (WHERE birth = 0) = 0),
month AS (SELECT treated, unnest(generate_series(0, max(coalesce(back, last)))) AS month FROM person GROUP BY treated),
counted AS (
  SELECT m.treated, m.month, count(*) FILTER (WHERE coalesce(back, last) >= m.month) AS at_risk, count(*) FILTER (WHERE back = m.month) AS returned,
         count(*) FILTER (WHERE back IS NULL AND last = m.month) AS lost
  FROM month m JOIN person p ON p.treated = m.treated GROUP BY ALL)
SELECT *, coalesce(exp(sum(CASE WHEN returned < at_risk THEN ln(1 - returned / at_risk) END) OVER w), 1)
          * (1 - max(CAST(returned = at_risk AS INT)) OVER w) AS still_out
FROM counted WINDOW w AS (PARTITION BY treated ORDER BY month)"""

# Reference SQL (DuckDB): months that follow each other have the same difference to their rank.
LABOUR_FORCE_SPELLS_SQL = "WITH " + CURRENT_PERSON_MONTHS_CTE + """,
ids AS (SELECT spanel, ssuid, epppnum, row_number() OVER (ORDER BY spanel, ssuid, epppnum) AS person_id FROM (SELECT DISTINCT spanel, ssuid, epppnum FROM current_pm)),
month AS (
  SELECT person_id, rhcalyr * 12 + rhcalmn AS m, max(CASE WHEN rmesr BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS rm_lfp
  FROM current_pm JOIN ids USING (spanel, ssuid, epppnum) WHERE rmesr <> -1 GROUP BY ALL),
island AS (SELECT *, m - row_number() OVER (PARTITION BY person_id, rm_lfp ORDER BY m) AS island FROM month),
spell AS (SELECT person_id, rm_lfp, min(m) AS a, max(m) AS b, count(*) AS months FROM island GROUP BY person_id, rm_lfp, island)
SELECT s.person_id, row_number() OVER (PARTITION BY s.person_id ORDER BY a) AS spell, s.rm_lfp,
       make_date(CAST((a - 1) // 12 AS INT), CAST((a - 1) % 12 + 1 AS INT), 1) AS start_date,
       make_date(CAST((b - 1) // 12 AS INT), CAST((b - 1) % 12 + 1 AS INT), 1) AS end_date, months,
       p.m IS NOT NULL AS start_seen, n.m IS NOT NULL AS end_seen
FROM spell s LEFT JOIN month p ON p.person_id = s.person_id AND p.m = a - 1 LEFT JOIN month n ON n.person_id = s.person_id AND n.m = b + 1"""
