"""Each SQL-checkable job equals its reference SQL run by DuckDB over the same tables."""

import pytest

from causeway.plans import descriptives, histories, preparation
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (preparation.ingest_survey_deliveries, preparation.CURRENT_PERSON_MONTHS_SQL),
    (preparation.quarantine_invalid_records, preparation.QUARANTINE_SQL),
    (preparation.delivery_quality_report, preparation.DELIVERY_QUALITY_SQL),
    (preparation.profile_raw_columns, preparation.PROFILE_COLUMNS_SQL),
    (preparation.describe_survey_columns, preparation.DESCRIBE_NUMERIC_SQL),
    (preparation.birth_reference_months, preparation.BIRTH_REFERENCE_MONTHS_SQL),
    (preparation.person_end_weight, preparation.PERSON_END_WEIGHT_SQL),
    (preparation.build_analysis_panel, preparation.ANALYSIS_PANEL_SQL),
    (descriptives.participation_counts, descriptives.PARTICIPATION_COUNTS_SQL),
    (descriptives.participation_rates_by_group, descriptives.PARTICIPATION_RATES_SQL),
    (descriptives.participation_trend, descriptives.PARTICIPATION_TREND_SQL),
    (descriptives.treated_vs_control_trend, descriptives.TREATED_VS_CONTROL_TREND_SQL),
    (descriptives.state_period_crosstab, descriptives.STATE_PERIOD_CROSSTAB_SQL),
    (descriptives.event_time_participation, descriptives.EVENT_TIME_PARTICIPATION_SQL),
    (descriptives.weight_quantiles, descriptives.WEIGHT_QUANTILES_SQL),
    (histories.panel_retention_by_wave, histories.PANEL_RETENTION_SQL),
    (histories.labour_force_return_curve, histories.RETURN_CURVE_SQL),
    (histories.labour_force_spells, histories.LABOUR_FORCE_SPELLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"{folder} tables are not present")
    df = job(spark, str(path))
    got = spark_rows(df, digits=6)
    want = duck_rows(duck(path), sql, df.columns, digits=6)
    assert_same_rows(got, want)
