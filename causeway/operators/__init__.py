"""DataFrame operators: ingest, panel windows, descriptives, models and effect estimators."""
