"""Study jobs: each takes ``(spark, data_dir)``, reads the survey tables there and returns a DataFrame."""
