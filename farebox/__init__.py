"""farebox: taxi-trip loading and analytics on Apache Spark.

The package reads trip and zone files (CSV, gzip CSV, Parquet) with typed
schema profiles, loads them into catalog tables, exports Parquet by month,
and answers trip questions with built-in DataFrame operations.
"""

__version__ = "0.1.0"
