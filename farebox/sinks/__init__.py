"""Sinks: catalog tables, Parquet folders and external databases."""

from farebox.sinks.jdbc import write_jdbc
from farebox.sinks.parquet import write_period_parquet
from farebox.sinks.tables import append_table, create_empty_table, overwrite_partitions, replace_table

__all__ = ["append_table", "create_empty_table", "overwrite_partitions", "replace_table", "write_jdbc",
           "write_period_parquet"]
