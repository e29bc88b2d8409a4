"""Prefix sums and positions over one global order, without a one-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
task. Here the rows are range-partitioned on the full sort key instead (the key
ends with a unique column, so even a value shared by a third of the rows is
spread over many ranges), the partition number is stamped on each row and the
result is checkpointed so that every later branch sees the same assignment.
Each range then needs only the totals of the ranges before it: a table with one
row per range, small by construction, broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir, shuffle_partitions

PART = "_range_part"


def _stamp_ranges(df: DataFrame, order: list[Column], num_ranges: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_ranges or max(shuffle_partitions(spark), 1)
    ranged = df.repartitionByRange(n, *order).withColumn(PART, F.spark_partition_id())
    # A reliable checkpoint fixes the sampled range bounds for all branches and
    # survives the loss of executors.
    return ranged.checkpoint(eager=True)


def with_prefix_totals(
    df: DataFrame,
    order: list[Column],
    measures: list[str] = (),
    num_ranges: int | None = None,
    maxes: list[str] = (),
) -> DataFrame:
    """Add ``position`` (1-based row number in ``order``) and running totals.

    ``order`` must determine a total order (end it with a unique column). For
    each name ``m`` in ``measures`` two columns are added: ``m_running_sum``, the
    sum of the non-null values of this and every earlier row (null while all of
    them are null), and ``m_running_count``, the number of those non-null
    values. ``total_rows`` holds the row count of the whole input. For each
    name in ``maxes``, ``m_prior_max`` is the largest non-null value among the
    rows strictly before this one (null when there is none).
    """
    ranged = _stamp_ranges(df, order, num_ranges)

    aggs = [F.count(F.lit(1)).alias("_n")]
    for m in measures:
        aggs += [F.sum(m).alias(f"_s_{m}"), F.count(m).alias(f"_c_{m}")]
    for m in maxes:
        aggs += [F.max(m).alias(f"_m_{m}")]
    per_range = ranged.groupBy(PART).agg(*aggs)

    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offset_cols = [
        F.col(PART),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.sum("_n").over(everything).alias("total_rows"),
    ]
    for m in measures:
        offset_cols += [
            F.sum(f"_s_{m}").over(before).alias(f"_s_before_{m}"),
            F.coalesce(F.sum(f"_c_{m}").over(before), F.lit(0)).alias(f"_c_before_{m}"),
        ]
    for m in maxes:
        offset_cols += [F.max(f"_m_{m}").over(before).alias(f"_m_before_{m}")]
    # One row per range: its size is bounded by the number of ranges.
    offsets = F.broadcast(per_range.select(*offset_cols))

    in_range = Window.partitionBy(PART).orderBy(*order)
    running = in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(offsets, PART).withColumn(
        "position", F.col("_n_before") + F.row_number().over(in_range)
    )
    for m in measures:
        local_sum = F.sum(m).over(running)
        prior = F.col(f"_s_before_{m}")
        out = out.withColumn(
            f"{m}_running_sum",
            F.when(prior.isNull() & local_sum.isNull(), F.lit(None)).otherwise(
                F.coalesce(prior, F.lit(0)) + F.coalesce(local_sum, F.lit(0))
            ),
        ).withColumn(f"{m}_running_count", F.col(f"_c_before_{m}") + F.count(m).over(running))
    earlier = in_range.rowsBetween(Window.unboundedPreceding, -1)
    for m in maxes:
        # greatest() skips nulls: null only when no earlier row has a value.
        out = out.withColumn(f"{m}_prior_max", F.greatest(F.col(f"_m_before_{m}"), F.max(m).over(earlier)))
    drop = [PART, "_n_before"] + [c for m in measures for c in (f"_s_before_{m}", f"_c_before_{m}")]
    drop += [f"_m_before_{m}" for m in maxes]
    return out.drop(*drop)


def equal_count_bands(position: Column, total: Column, bands: int) -> Column:
    """Band number 1..bands for a 1-based position among ``total`` rows.

    Bands are consecutive and their sizes differ by at most one, larger bands
    first, as ``ntile`` does: with total = bands*q + r the first r bands hold
    q + 1 rows.
    """
    q = F.floor(total / F.lit(bands))
    r = total - q * F.lit(bands)
    big = (q + 1) * r  # rows held by the larger bands
    in_big = F.floor((position - 1) / (q + 1)) + 1
    in_small = r + F.floor((position - 1 - big) / F.when(q > 0, q).otherwise(F.lit(1))) + 1
    return F.when(position <= big, in_big).otherwise(in_small).cast("int")
