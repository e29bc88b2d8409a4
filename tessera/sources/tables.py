"""Landed tables, read by name from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import work_path

# Declared schema of the raw retail order lines, as exported.
ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
    ]
)

DECLARED_SCHEMAS = {"order_lines": ORDER_LINES_SCHEMA}


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``, with its declared schema when it has one."""
    return read_parquet(spark, f"{base.rstrip('/')}/{name}.parquet", DECLARED_SCHEMAS.get(name))


_STORED: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, path: str) -> tuple:
    """A fingerprint of the files under ``path``: count, total size, newest change, hash.

    Computed on the executors from file metadata only (the content column is
    never read) and returned as one row, however many files there are.
    """
    listing = spark.read.format("binaryFile").load(path)
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest"),
    ).first()
    return tuple(row)


def stored_once(spark: SparkSession, base: str, name: str, inputs: list[str], write: Callable[[str], None]) -> DataFrame:
    """A Parquet table derived from ``inputs``, the landed tables in ``base``.

    ``write`` puts it into the work folder that it is given. That happens once
    per session and input version (file names, sizes and modification times),
    so reports that share a derived table do not compute it again. A table whose
    folder was deleted is written anew.
    """
    paths = [f"{base.rstrip('/')}/{table}.parquet" for table in inputs]
    key = (spark.sparkContext.applicationId, name, *((p, _input_signature(spark, p)) for p in paths))
    if key in _STORED:
        try:
            return spark.read.parquet(_STORED[key])
        except AnalysisException:  # deleted since
            pass
    _STORED[key] = work_path(spark, name)
    write(_STORED[key])
    return spark.read.parquet(_STORED[key])
