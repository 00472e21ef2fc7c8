"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the
Parquet tables it needs from ``data_dir`` and returns a DataFrame."""
