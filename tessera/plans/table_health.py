"""Profiling and one-command cleaning jobs, run here over the raw order lines.

The operators themselves (:mod:`tessera.operators.quality`) work on any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.sources.files import null_tokens_to_null
from tessera.sources.tables import read_table


def run_profile_table(spark: SparkSession, base: str) -> DataFrame:
    return quality.profile_table(read_table(spark, base, "order_lines"))


def run_null_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_counts(read_table(spark, base, "order_lines"))


def run_validate_listing_rows(spark: SparkSession, base: str) -> DataFrame:
    """Nulls, repeated rows and mixed contents of the listing rows, whose fields are all text."""
    return quality.validate_table(read_table(spark, base, "listing_rows"))


def run_auto_clean_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Clean the raw order lines and write them as Parquet (the input's format)."""
    from tessera.session import work_path

    table, _ = quality.publish_auto_clean(read_table(spark, base, "order_lines"), work_path(spark, "auto_clean"))
    return table


def run_approx_impute_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fill values for the numeric columns of the deduplicated lines."""
    deduped = quality.snake_case_names(read_table(spark, base, "order_lines")).dropDuplicates()
    return quality.approx_medians(deduped).withColumnRenamed("median", "fill_value")


def validate_text_table(df: DataFrame) -> DataFrame:
    """Missing values, repeated records and columns mixing numbers with text, for a table of text.

    A value is missing if it is null, empty or a usual word for it, such as N/A.
    Missing values equal each other; other text is compared exactly.
    """
    found = quality.validate_table(null_tokens_to_null(df))
    shown = F.when(F.col("check") == "mixed_types", "number,string").otherwise(F.col("value"))
    return found.select("check", F.col("column_name").alias("field"), shown.alias("value"))


def run_validate_text_table(spark, base):
    """Validate the text fields of the listing rows."""
    return validate_text_table(read_table(spark, base, "listing_rows").drop("source_file", "line_no"))
