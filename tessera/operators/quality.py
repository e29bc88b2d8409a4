"""Profiling, validation and cleaning operators for any table.

All reports are DataFrames. Each scans the table once where it can: null
counts are one aggregate over every column, not a job per column.

Exact medians (:func:`exact_medians`) are computed without holding a column's
values in one task: quantile sketches bracket every column's median, the values
below the bracket are only counted, and the few inside it are ranked with a
distributed prefix count. :func:`approx_medians` stops at the sketch, for a
single cheap pass on very large tables.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.sinks import CSV_READ, CSV_WRITE, append_counts
from tessera.operators.ordered import with_prefix_totals

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# --------------------------------------------------------------------------- names


def _rename(df: DataFrame, fn) -> DataFrame:
    names = [fn(c) for c in df.columns]
    seen = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)


def snake_case_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case, and turn each whitespace run into '_'."""
    return _rename(df, lambda c: re.sub(r"\s+", "_", c.strip().lower()))


def sanitize_names(df: DataFrame) -> DataFrame:
    """Every character other than an ASCII letter, digit or '_' becomes '_'."""
    return _rename(df, lambda c: re.sub(r"[^A-Za-z0-9_]", "_", c))


def compact_names(df: DataFrame) -> DataFrame:
    """Strip, then delete spaces and hyphens."""
    return _rename(df, lambda c: c.strip().replace(" ", "").replace("-", ""))


# --------------------------------------------------------------------------- profiles


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, row and column counts."""
    spark = df.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(cols, "position int, column_name string, column_type string")
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return F.broadcast(meta).crossJoin(count).select(
        "position", "column_name", "column_type", "row_count", F.lit(len(cols)).alias("column_count")
    )


def _unpivot_one_row(row: DataFrame, name: str, value: str) -> DataFrame:
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").alias(value)) for c in row.columns])).alias("_r")
    ).select("_r.*")


def null_counts(df: DataFrame, only_nonzero: bool = False) -> DataFrame:
    """Nulls per column in one aggregate pass; NaN and empty strings are not null."""
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    out = _unpivot_one_row(row, "column_name", "null_count")
    return out.where(F.col("null_count") > 0) if only_nonzero else out


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows (nulls equal), and the row count."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"),
    )


def duplicate_groups(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Groups of rows equal on every column but ``ignore``, with their size (> 1)."""
    keys = [c for c in df.columns if c not in ignore]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("repeat_count")).where(F.col("repeat_count") > 1)


NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def validate_table(df: DataFrame) -> DataFrame:
    """Nulls, repeated rows and text columns of mixed content, as (check, column_name, value).

    ``nulls`` has a row for each column with nulls, ``duplicates`` one row with
    the number of rows beyond the first of their kind, and ``mixed_types`` a row
    for each text column that holds numbers and other text, with how many of each.
    Nulls and contents are counted in one pass; only identical rows are shuffled.
    """
    texts = string_columns(df)
    nulls = [F.struct(F.lit("nulls").alias("check"), F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").isNull()).alias("a"), F.lit(1).cast("bigint").alias("b")) for c in df.columns]
    mixed = [
        F.struct(F.lit("mixed_types").alias("check"), F.lit(c).alias("column_name"), F.count_if(F.col(f"`{c}`").rlike(NUMBER_TEXT)).alias("a"), F.count_if(~F.col(f"`{c}`").rlike(NUMBER_TEXT)).alias("b"))
        for c in texts
    ]
    found = df.agg(F.array(*nulls, *mixed).alias("r")).select(F.explode("r").alias("r")).select("r.*").where("a > 0 AND b > 0")
    shown = F.when(F.col("check") == "nulls", F.col("a").cast("string")).otherwise(F.format_string("number:%d,text:%d", "a", "b"))
    repeats = duplicate_count(df).select(
        F.lit("duplicates").alias("check"), F.lit(None).cast("string").alias("column_name"), F.coalesce("duplicate_rows", F.lit(0)).cast("string").alias("value")
    )
    return found.select("check", "column_name", shown.alias("value")).unionByName(repeats)


# --------------------------------------------------------------------------- medians and imputation


def _median_brackets(df: DataFrame, columns: list[str], accuracy: int) -> list[tuple]:
    """(column, low, high, values, values below low) with the median's ranks between low and high.

    Columns without values are left out. Where a sketch missed the middle ranks,
    the bracket is open (None) and holds all values.
    """
    values = [F.col(f"`{c}`").cast("double") for c in columns]
    around = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    sketched = df.agg(*[F.percentile_approx(v, around, accuracy).alias(f"c{i}") for i, v in enumerate(values)]).first()
    found = [(c, v, *ends) for c, v, ends in zip(columns, values, sketched) if ends]
    if not found:
        return []
    counts = df.agg(*[
        F.struct(F.count(v), F.count_if(v < F.lit(low)), F.count_if(v <= F.lit(high))).alias(f"c{i}")
        for i, (_, v, low, high) in enumerate(found)
    ]).first()
    out = []
    for (c, _, low, high), (n, below, upto) in zip(found, counts):
        held = below < (n + 1) // 2 and n // 2 + 1 <= upto
        out.append((c, low, high, n, below) if held else (c, None, None, n, 0))
    return out


def exact_medians(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """(column_name, median) with the exact median of each numeric column.

    For n values the median is the value at rank (n + 1) / 2, or the mean of the
    two middle values when n is even. All-null columns give a null median.
    ``accuracy`` is that of the sketches; it changes the work, not the result.
    """
    columns = columns if columns is not None else numeric_columns(df)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    brackets = _median_brackets(df, columns, accuracy)
    if not brackets:
        return names.withColumn("median", F.lit(None).cast("double"))

    def cell(c: str, low: float | None, high: float | None) -> Column:
        v = F.col(f"`{c}`").cast("double")
        inside = v.isNotNull() if low is None else v.between(F.lit(low), F.lit(high))
        return F.when(inside, F.struct(F.lit(c).alias("column_name"), v.alias("value")))

    cells = df.select(F.explode(F.array_compact(F.array(*[cell(c, low, high) for c, low, high, _, _ in brackets]))).alias("_c")).select("_c.*")
    counted = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_k"))
    ranked = with_prefix_totals(counted, [F.asc("column_name"), F.asc("value")], ["_k"])
    # Cumulative counts run across columns: take off those of earlier columns, add the values below the bracket.
    start = ranked.groupBy("column_name").agg(F.min(F.col("_k_running_sum") - F.col("_k")).alias("_before"))
    sizes = df.sparkSession.createDataFrame([(c, n, below) for c, _, _, n, below in brackets], "column_name string, _n bigint, _below bigint")
    last = F.col("_k_running_sum") - F.col("_before") + F.col("_below")
    first = last - F.col("_k") + 1
    lower = F.when(F.floor((F.col("_n") + 1) / 2).between(first, last), F.col("value"))
    upper = F.when((F.floor(F.col("_n") / 2) + 1).between(first, last), F.col("value"))
    # One row per column on the broadcast sides.
    placed = ranked.join(F.broadcast(start), "column_name").join(F.broadcast(sizes), "column_name")
    found = placed.groupBy("column_name").agg(((F.max(lower) + F.max(upper)) / 2).alias("median"))
    return F.broadcast(names).join(found, "column_name", "left")


def group_medians(df: DataFrame, key: str, value: str) -> DataFrame:
    """(``key``, median) with the exact median of the non-null values of every group that has any.

    Equal values are counted first, and running totals over all distinct values
    place the middle ones, so a group of any size is spread over many tasks.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(F.col(key), F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_k"))
    ranked = with_prefix_totals(counted, [F.asc(key), F.asc("_v")], ["_k"])
    sizes = ranked.groupBy(key).agg(F.sum("_k").alias("_n"), F.max("_k_running_sum").alias("_end"))
    rows = ranked.join(sizes.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")))
    last = F.col("_k_running_sum") - F.col("_end") + F.col("_n")
    first = last - F.col("_k") + 1
    lower = F.when(F.expr("(_n + 1) div 2").between(first, last), F.col("_v"))
    upper = F.when(F.expr("_n div 2 + 1").between(first, last), F.col("_v"))
    return rows.groupBy(key).agg(((F.max(lower) + F.max(upper)) / 2).alias("median"))


def approx_medians(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """(column_name, median) from the quantile sketch; rank error about n / accuracy.

    The result is always one of the column's values. One aggregate pass with
    fixed-size sketches merged across tasks.
    """
    columns = columns if columns is not None else numeric_columns(df)
    row = df.agg(*[F.percentile_approx(F.col(f"`{c}`").cast("double"), 0.5, accuracy).alias(c) for c in columns])
    return _unpivot_one_row(row, "column_name", "median")


def impute_missing(df: DataFrame, medians: DataFrame, fill_text: str = "Unknown") -> DataFrame:
    """Numeric nulls become the column's median (as double); string nulls ``fill_text``.

    ``medians`` is (column_name, median), one row per numeric column: a small
    table bounded by the column count, pivoted to one row and broadcast.
    """
    numeric = set(numeric_columns(df))
    strings = set(string_columns(df))
    wide = medians.groupBy().pivot("column_name", sorted(numeric)).agg(F.first("median"))
    wide = wide.select(*[F.col(f"`{c}`").alias(f"_median_{i}") for i, c in enumerate(sorted(numeric))])
    index = {c: i for i, c in enumerate(sorted(numeric))}

    def filled(c: str) -> Column:
        col = F.col(f"`{c}`")
        if c in numeric:
            return F.coalesce(col.cast("double"), F.col(f"_median_{index[c]}")).alias(c)
        if c in strings:
            return F.coalesce(col, F.lit(fill_text)).alias(c)
        return col

    return df.crossJoin(F.broadcast(wide)).select(*[filled(c) for c in df.columns])


def auto_clean(df: DataFrame, exact: bool = True) -> DataFrame:
    """Normalise names, drop identical rows, then fill gaps (medians from the deduplicated rows)."""
    deduped = snake_case_names(df).dropDuplicates()
    medians = exact_medians(deduped) if exact else approx_medians(deduped)
    return impute_missing(deduped, medians)


def publish_auto_clean(df: DataFrame, path: str, fmt: str = "parquet", exact: bool = True) -> tuple[DataFrame, dict]:
    """Run :func:`auto_clean`, write the result in ``fmt`` and report what changed.

    Rows removed and cells filled are gathered while the table is written, and
    logged in ``<path>_counts``.
    """
    rows_in, stats = Observation("rows_in"), Observation("gaps")
    observed = df.observe(rows_in, F.count(F.lit(1)).alias("rows"))
    deduped = snake_case_names(observed).dropDuplicates()
    fillable = numeric_columns(deduped) + string_columns(deduped)
    deduped = deduped.observe(
        stats,
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"gaps_{i}") for i, c in enumerate(fillable)],
    )
    # The deduplicated rows feed both the medians and the write: keep them
    # (memory, spilling to disk) for the length of the job instead of
    # deduplicating twice. Lost blocks are recomputed from the lineage.
    deduped = deduped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        medians = exact_medians(deduped) if exact else approx_medians(deduped)
        cleaned = impute_missing(deduped, medians)
        cleaned.write.mode("overwrite").options(**(CSV_WRITE if fmt == "csv" else {})).format(fmt).save(path)
    finally:
        deduped.unpersist()
    seen = stats.get
    report = {
        "rows_removed": rows_in.get["rows"] - seen["rows"],
        "cells_filled": sum(seen[f"gaps_{i}"] for i in range(len(fillable))),
    }
    append_counts(df.sparkSession, report, f"{path.rstrip('/')}_counts")
    reader = df.sparkSession.read.schema(cleaned.schema).options(**(CSV_READ if fmt == "csv" else {}))
    return reader.format(fmt).load(path), report
