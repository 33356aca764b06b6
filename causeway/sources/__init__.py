"""Readers for the survey deliveries and their lookup tables."""

from causeway.sources.survey import (
    CODE_BAND_SCHEMA,
    PERSON_MONTH_COLUMNS,
    PERSON_MONTH_SCHEMA,
    POLICY_CALENDAR_SCHEMA,
    STATE_CODE_SCHEMA,
    SurveyTables,
    read_person_months,
)

__all__ = [
    "CODE_BAND_SCHEMA",
    "PERSON_MONTH_COLUMNS",
    "PERSON_MONTH_SCHEMA",
    "POLICY_CALENDAR_SCHEMA",
    "STATE_CODE_SCHEMA",
    "SurveyTables",
    "read_person_months",
]
