"""Writers: CSV, JSON Lines, Parquet, named tables and views, and layout jobs.

Every writer takes the destination as an argument and writes with Spark's
distributed writers; nothing passes through the driver. A job never writes to
the path it reads from.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shuffle_partitions

# CSV written with a header, text kept exactly (Spark's writer trims leading and
# trailing spaces unless told not to), quotes escaped by doubling.
CSV_WRITE = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matching read options: header, quoted fields may span lines.
CSV_READ = {"header": True, "escape": '"', "multiLine": True}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV; ``single_file`` uses one writer task (small outputs only)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def write_json(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite ``path`` with JSON Lines (splittable), optionally partitioned."""
    df.write.mode("overwrite").partitionBy(*partition_by).json(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> None:
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def append_counts(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    """Add a run's counts (``measure``, ``value``, ``written_at``) to the log at ``path``."""
    rows = spark.createDataFrame(list(counts.items()), "measure string, value bigint").coalesce(1)
    rows.withColumn("written_at", F.current_timestamp()).write.mode("append").parquet(path)


def write_like_source(df: DataFrame, path: str, fmt: str) -> str:
    """Write in the input's format ('csv', 'json' or 'parquet') and return the path."""
    fmt = fmt.lower()
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    elif fmt in ("json", "parquet"):
        writer.format(fmt).save(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return path


def save_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> DataFrame:
    """Save as a named Parquet table in the current catalog and return it.

    The files go to ``path`` if one is given, else to the warehouse. An
    overwritten table's old files at another path stay there.
    """
    df.write.mode(mode).format("parquet").saveAsTable(name, **({"path": path} if path else {}))
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Make ``df``, which may read the named table itself, that table's new content; return the table.

    The rows are written to the new folder ``path`` first, and then the name moves
    there in one step. The old files stay.
    """
    df.write.mode("errorifexists").parquet(path)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    df.sparkSession.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


def create_bucketed_table(spark: SparkSession, name: str, columns: str, key: str, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """A named Parquet table bucketed and sorted by ``key``, so that joins on it move the other side only.

    Nothing happens if the session knows the table; files already at ``path``
    belong to it again. ``columns`` are given as in SQL. The number of buckets is
    fixed for good (default: the shuffle partitions).
    """
    place = "LOCATION '{}'".format(path.replace("\\", "\\\\").replace("'", "\\'")) if path else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets or shuffle_partitions(spark)} BUCKETS {place}"
    )
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def compact_table(spark: SparkSession, src: str, dst: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite the Parquet table at ``src`` into evenly sized files at ``dst``.

    The number of output partitions comes from the row count (one action over
    the file footers' statistics); ``rebalance`` spreads rows evenly without a
    key, and ``maxRecordsPerFile`` caps every file. ``dst`` must differ from
    ``src``; the source is only read.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    table = spark.read.parquet(src)
    rows = table.count()
    files = max(1, math.ceil(rows / rows_per_file))
    (
        table.hint("rebalance", files)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .parquet(dst)
    )
    return spark.read.parquet(dst)


def write_clustered(df: DataFrame, path: str, keys: list[str], files: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Each file then covers a narrow key range, so Parquet min/max statistics let
    a filter on the keys skip most files and row groups.
    """
    n = files or shuffle_partitions(df.sparkSession)
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
