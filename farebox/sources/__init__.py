"""Sources: Parquet files, CSV files typed by profile, and loaded tables."""
