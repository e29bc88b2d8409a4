"""Readers and writers.

``tables``  landed Parquet tables by name, with their declared schemas
``files``   CSV folders, dated JSON pages, bronze payload files, workbooks
``sinks``   CSV, JSON and Parquet writers, named tables, views, compaction
"""

from tessera.sources.tables import read_table, read_parquet

__all__ = ["read_table", "read_parquet"]
