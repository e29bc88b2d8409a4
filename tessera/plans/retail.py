"""Retail order lines: the clean sales table and the reports that read it.

Every report takes the *clean lines* produced by :func:`clean_order_lines`:
one row per distinct order line (repeats that differ only in ``row_id`` are
dropped, the lowest ``row_id`` kept), money as decimals rounded to cents per
line. Sums are exact decimal sums; ranks always end with a unique tie-break,
so results do not depend on partitioning.

Scale notes. All grouped reports are hash aggregates with a map-side partial
aggregate, so a hot customer or region (a tenth or a third of all lines) is
pre-combined in every task before the shuffle. Top-k reports use Spark's
``TakeOrderedAndProject`` (a per-task top-k, then a merge) instead of a full
sort. Running totals and bands over the global line order use
:mod:`tessera.operators.ordered`, never a window without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import mean_half_away, ratio_half_away
from tessera.operators.keyfilters import filter_of, split
from tessera.operators.ordered import equal_count_bands, with_prefix_totals
from tessera.session import work_path
from tessera.sources.sinks import append_counts

KEY_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
]
CLEAN_COLUMNS = ["row_id"] + KEY_COLUMNS

DEC_TOTAL = "decimal(38,2)"


# --------------------------------------------------------------------------- cleaning


def drop_repeats_ignoring(df: DataFrame, id_col: str) -> DataFrame:
    """Rows equal in every column but ``id_col`` become one, keeping the lowest id.

    Nulls compare equal and text is compared exactly. Only a digest of each row
    is sent to find those that may repeat; all others stay where they are. The
    aggregate is partial per task, so a group of copies holding a large share of
    rows is combined before the shuffle.
    """
    rest = [c for c in df.columns if c != id_col]
    digest, path = F.xxhash64(*rest), work_path(df.sparkSession, "repeated-rows")
    df.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest").write.parquet(path)
    alone, others = split(df, digest, filter_of(df.sparkSession.read.parquet(path), F.col("digest")))
    return alone.unionByName(others.groupBy(*rest).agg(F.min(id_col).alias(id_col)).select(*df.columns))


def typed_columns() -> list[Column]:
    """The columns of clean lines, cast from those of raw lines."""
    types = {"row_id": "bigint", "sales": "decimal(18,2)", "quantity": "int", "discount": "decimal(5,4)", "profit": "decimal(18,4)"}
    return [F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in CLEAN_COLUMNS]


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Raw order lines to clean lines: deduplicated and typed.

    sales becomes decimal(18,2) and profit decimal(18,4), both rounded half away
    from zero; discount decimal(5,4); quantity int. Other columns keep their
    values.
    """
    return drop_repeats_ignoring(raw.select(*CLEAN_COLUMNS), "row_id").select(*typed_columns())


def publish_clean_order_lines(raw: DataFrame, path: str, view_name: str = "sales") -> tuple[DataFrame, dict]:
    """Clean the raw lines, overwrite the table at ``path`` and register a view.

    Returns the table read back from ``path`` and the row counts before and
    after deduplication, logged in ``<path>_counts``.
    """
    after = Observation("clean_lines")
    clean = clean_order_lines(raw).observe(after, F.count(F.lit(1)).alias("rows"))
    clean.write.mode("overwrite").parquet(path)
    table = raw.sparkSession.read.parquet(path)
    table.createOrReplaceTempView(view_name)
    counts = {"rows_before": raw.count(), "rows_after": after.get["rows"]}
    counts["repeats_removed"] = counts["rows_before"] - counts["rows_after"]
    append_counts(raw.sparkSession, counts, f"{path.rstrip('/')}_counts")
    return table, counts


def order_line_repeats(raw: DataFrame) -> DataFrame:
    """Groups of raw lines equal in everything but row_id, with their size."""
    return (
        raw.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("repeat_count"))
        .where(F.col("repeat_count") > 1)
    )


# --------------------------------------------------------------------------- checks


def sales_validity_counts(lines: DataFrame) -> DataFrame:
    valid = F.when(F.col("sales").isNotNull() & (F.col("sales") >= 0), "Yes").otherwise("No")
    return lines.groupBy(valid.alias("valid_sales")).agg(F.count(F.lit(1)).alias("line_count"))


def profit_sign_counts(lines: DataFrame) -> DataFrame:
    p = F.col("profit")
    label = (
        F.when(p.isNull(), "Invalid")
        .when(p > 0, "Positives")
        .when(p < 0, "Negatives")
        .otherwise("Zeros")
    )
    return lines.groupBy(label.alias("profit_sign")).agg(F.count(F.lit(1)).alias("line_count"))


# --------------------------------------------------------------------------- headline figures


def retail_kpis(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.sum("sales").cast(DEC_TOTAL).alias("total_sales"),
        F.round(F.sum("profit"), 2).cast(DEC_TOTAL).alias("total_profit"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct("product_id").alias("product_count"),
    )


def approx_customer_count(lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and products.

    One pass, fixed-size sketches merged across tasks; deterministic for a
    given input. ``rsd`` 0.02 (a 2 % standard error) keeps estimates inside
    5 % of the exact count; halving it quadruples the sketch and, measured,
    triples the run time.
    """
    return lines.agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).alias("approx_products"),
    )


def avg_sales_per_order(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("order_id").agg(
        F.sum("sales").alias("_s"), F.count("sales").alias("_c"), F.count(F.lit(1)).alias("line_count")
    )
    return grouped.select(
        "order_id", mean_half_away(F.col("_s"), 2, F.col("_c"), 2).alias("avg_sales"), "line_count"
    )


def product_categories(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category", "sub_category").agg(F.count(F.lit(1)).alias("line_count"))


def lines_by_region(lines: DataFrame) -> DataFrame:
    return lines.groupBy("region").agg(F.count(F.lit(1)).alias("line_count"))


def sales_by_region(lines: DataFrame) -> DataFrame:
    """Total sales per region; the flagship report."""
    return lines.groupBy("region").agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))


def profit_by_region(lines: DataFrame) -> DataFrame:
    return lines.groupBy("region").agg(F.round(F.sum("profit"), 2).cast(DEC_TOTAL).alias("total_profit"))


def sales_by_category(lines: DataFrame) -> DataFrame:
    return lines.groupBy("category").agg(F.round(F.sum("sales"), 2).cast(DEC_TOTAL).alias("total_sales"))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales per calendar month, all years pooled (January of every year together)."""
    month = F.month("order_date")
    return (
        lines.groupBy(month.alias("month_num"))
        .agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))
        .select(
            F.col("month_num").cast("int"),
            F.lpad(F.col("month_num").cast("string"), 2, "0").alias("month_2d"),
            F.date_format(F.make_date(F.lit(2000), F.col("month_num"), F.lit(1)), "MMMM").alias("month_name"),
            "total_sales",
        )
    )


def yearly_sales(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_last(), "order_year")
    )


def avg_discount_by_category(lines: DataFrame) -> DataFrame:
    """Plain (unweighted) mean discount per category, as a number and a label."""
    g = lines.groupBy("category").agg(F.sum("discount").alias("_s"), F.count("discount").alias("_c"))
    exact_pct = ratio_half_away(F.col("_s") * F.lit(100), 4, F.col("_c"), 0, 2)
    return g.select(
        "category",
        (F.col("_s") / F.col("_c")).cast("double").alias("avg_discount"),
        F.when(F.col("_c") > 0, F.concat(exact_pct.cast("string"), F.lit("%"))).alias("discount_label"),
    )


def segment_tax_rate(lines: DataFrame) -> DataFrame:
    s = F.col("segment")
    rate = (
        F.when(s == "Consumer", F.lit("0.05"))
        .when(s == "Home Office", F.lit("0.10"))
        .when(s == "Corporate", F.lit("0.15"))
        .otherwise(F.lit("0"))
        .cast("decimal(3,2)")
    )
    return lines.select("row_id", "segment", rate.alias("tax_rate"))


def product_dimension(lines: DataFrame, view_name: str | None = "products") -> DataFrame:
    """Distinct (product_id, product_name, category, sub_category), saved as a view."""
    dim = lines.select("product_id", "product_name", "category", "sub_category").distinct()
    if view_name:
        dim.createOrReplaceTempView(view_name)
    return dim


def profit_vs_sales(lines: DataFrame) -> DataFrame:
    """The (sales, profit) pairs behind a scatter chart, in profit order."""
    return lines.select("row_id", "sales", "profit").orderBy(F.col("profit").asc_nulls_first(), "row_id")


def profit_margin(lines: DataFrame) -> DataFrame:
    """profit / sales to 5 decimals, exact; null for zero or missing sales."""
    return lines.select(
        "row_id", ratio_half_away(F.col("profit"), 4, F.col("sales"), 2, 5).alias("profit_margin")
    )


def subcategories_by_line_count(lines: DataFrame, lo: int = 100, hi: int = 500) -> DataFrame:
    return (
        lines.groupBy("sub_category")
        .agg(F.count("product_id").alias("line_count"))
        .where(F.col("line_count").between(lo, hi))
    )


def ship_date_anomalies(lines: DataFrame) -> DataFrame:
    """Per ship mode: lines, missing ship dates, lines shipped before their order, mean days to ship.

    The mean is over lines with a ship date on or after the order date.
    """
    days = F.datediff("ship_date", "order_date")
    return lines.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("ship_date").isNull()).alias("missing_ship_date"),
        F.count_if(days < 0).alias("shipped_before_order"),
        F.avg(F.when(days >= 0, days)).alias("avg_days_to_ship"),
    )


def customer_name_variants(lines: DataFrame) -> DataFrame:
    """Customer ids written with more than one name spelling, with the spellings.

    Distinct (id, name) pairs are found first, so a hot customer's lines are
    reduced per task before the grouping by id.
    """
    pairs = lines.where(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()).select(
        "customer_id", "customer_name"
    ).distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("name_count"), F.sort_array(F.collect_list("customer_name")).alias("names"))
        .where(F.col("name_count") > 1)
    )


def late_arriving_lines(raw: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Lines that arrived (by row_id) after a line whose order date is more than ``min_lag_days`` later.

    The latest order date among all earlier arrivals comes from a distributed
    prefix maximum in row_id order; the lag sizes a streaming watermark.
    """
    out = with_prefix_totals(raw.select("row_id", "order_id", "order_date"), [F.asc("row_id")], maxes=["order_date"])
    lag = F.datediff("order_date_prior_max", "order_date")
    return out.where(lag > min_lag_days).select(
        "row_id", "order_id", "order_date",
        F.col("order_date_prior_max").alias("latest_earlier_order_date"), lag.cast("int").alias("lag_days"),
    )


# --------------------------------------------------------------------------- rankings


def _top(grouped: DataFrame, order: list, k: int, rank_name: str, columns: list[str]) -> DataFrame:
    """First k rows of ``grouped`` in ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as a per-task top-k and a merge of k rows per
    task; the numbering window then sees only those k rows.
    """
    top = grouped.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *columns)


def _product_totals(lines: DataFrame, measure: str) -> DataFrame:
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(measure).alias("_total"))
        .where(F.col("_total").isNotNull())
    )


def top_products_by_sales(lines: DataFrame, k: int = 10) -> DataFrame:
    g = _product_totals(lines, "sales").withColumn("total_sales", F.col("_total").cast(DEC_TOTAL))
    return _top(g, [F.desc("total_sales"), F.asc("product_id")], k, "sales_rank", ["product_id", "total_sales"])


def bottom_products_by_profit(lines: DataFrame, k: int = 10) -> DataFrame:
    g = _product_totals(lines, "profit").withColumn("total_profit", F.round("_total", 2).cast(DEC_TOTAL))
    return _top(g, [F.asc("total_profit"), F.asc("product_id")], k, "profit_rank", ["product_id", "total_profit"])


def loss_making_products(lines: DataFrame, k: int = 5) -> DataFrame:
    return bottom_products_by_profit(lines, k)


def category_profit_extremes(lines: DataFrame) -> DataFrame:
    g = (
        lines.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.round(F.sum("profit"), 2).cast(DEC_TOTAL).alias("total_profit"))
        .where(F.col("total_profit").isNotNull())
    )
    most = g.orderBy(F.desc("total_profit"), F.asc("category")).limit(1).select(F.lit("most").alias("extreme"), "category", "total_profit")
    least = g.orderBy(F.asc("total_profit"), F.asc("category")).limit(1).select(F.lit("least").alias("extreme"), "category", "total_profit")
    return most.unionByName(least)


def top_subcategory(lines: DataFrame) -> DataFrame:
    g = (
        lines.where(F.col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    return g.orderBy(F.desc("total_sales"), F.asc("sub_category")).limit(1)


def top_customers(lines: DataFrame, k: int = 5) -> DataFrame:
    g = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    return _top(g, [F.desc("total_sales"), F.asc("customer_id")], k, "sales_rank", ["customer_id", "total_sales"])


def top_named_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    g = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_name")
        .agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    order = [F.desc("total_sales"), F.asc("customer_id"), F.asc_nulls_first("customer_name")]
    return _top(g, order, k, "sales_rank", ["customer_id", "customer_name", "total_sales"])


def top_customers_distinct_amounts(lines: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by the sum of their *distinct* sale amounts.

    Two aggregates: the (customer, amount) pairs are deduplicated first (map-side
    partial distinct), then summed per customer.
    """
    pairs = (
        lines.where(F.col("customer_id").isNotNull() & F.col("sales").isNotNull())
        .select("customer_id", "sales")
        .distinct()
    )
    g = pairs.groupBy("customer_id").agg(F.sum("sales").cast(DEC_TOTAL).alias("distinct_amount_total"))
    order = [F.desc("distinct_amount_total"), F.asc("customer_id")]
    return _top(g, order, k, "sales_rank", ["customer_id", "distinct_amount_total"])


def customer_category_sales(lines: DataFrame, k: int = 20) -> DataFrame:
    g = (
        lines.groupBy("customer_name", "segment", "category")
        .agg(F.sum("sales").cast(DEC_TOTAL).alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    order = [
        F.desc("total_sales"),
        F.asc_nulls_first("customer_name"),
        F.asc_nulls_first("segment"),
        F.asc_nulls_first("category"),
    ]
    return _top(g, order, k, "sales_rank", ["customer_name", "segment", "category", "total_sales"])


def product_sales_rank(lines: DataFrame) -> DataFrame:
    """Every product ranked by total sales, highest first, ties sharing a rank.

    rank = 1 + number of products with a strictly greater total. The distinct
    totals are counted, a distributed prefix count over them (descending) gives
    the number of products above each total, and that is joined back by total.
    """
    totals = _product_totals(lines, "sales").select("product_id", F.col("_total").cast(DEC_TOTAL).alias("total_sales"))
    per_value = totals.groupBy("total_sales").agg(F.count(F.lit(1)).alias("_k"))
    ranked_values = with_prefix_totals(per_value, [F.desc("total_sales")], ["_k"]).select(
        "total_sales", (F.col("_k_running_sum") - F.col("_k") + F.lit(1)).cast("int").alias("sales_rank")
    )
    return totals.join(ranked_values, "total_sales").select("product_id", "total_sales", "sales_rank")


# --------------------------------------------------------------------------- per-line windows


def region_total_per_line(lines: DataFrame) -> DataFrame:
    """Each line with its region's total sales and its share of that total.

    The region totals are a partial-then-final aggregate, written and read back,
    so that the planner knows how small they are and joins them without moving
    the lines. A window partitioned by region would instead put every line of a
    hot region into one task.
    """
    path = work_path(lines.sparkSession, "region_totals")
    lines.groupBy("region").agg(F.sum("sales").cast(DEC_TOTAL).alias("region_sales")).coalesce(1).write.parquet(path)
    totals = lines.sparkSession.read.parquet(path)
    joined = lines.alias("l").join(totals.alias("t"), F.col("l.region").eqNullSafe(F.col("t.region")), "left")
    return joined.select(
        F.col("l.row_id").alias("row_id"),
        F.col("l.region").alias("region"),
        F.col("l.sales").alias("sales"),
        F.col("t.region_sales").alias("region_sales"),
        ratio_half_away(F.col("l.sales"), 2, F.col("t.region_sales"), 2, 6).alias("share"),
    )


def running_sales(lines: DataFrame) -> DataFrame:
    """Cumulative sales over all lines in (order_date, row_id) order."""
    order = [F.asc_nulls_first("order_date"), F.asc("row_id")]
    out = with_prefix_totals(lines.select("row_id", "order_date", "sales"), order, ["sales"])
    return out.select("row_id", "order_date", "sales", F.col("sales_running_sum").cast(DEC_TOTAL).alias("running_sales"))


def expanding_mean_sales(lines: DataFrame) -> DataFrame:
    """Mean sales of all lines so far in (order_date, row_id) order."""
    order = [F.asc_nulls_first("order_date"), F.asc("row_id")]
    out = with_prefix_totals(lines.select("row_id", "order_date", "sales"), order, ["sales"])
    mean = mean_half_away(F.col("sales_running_sum"), 2, F.col("sales_running_count"), 2)
    return out.select("row_id", "order_date", mean.alias("mean_sales"))


def sales_terciles(lines: DataFrame) -> DataFrame:
    """High / Medium / Low: three equal-count bands by descending sales."""
    order = [F.desc_nulls_last("sales"), F.asc("row_id")]
    out = with_prefix_totals(lines.select("row_id", "sales"), order)
    band = equal_count_bands(F.col("position"), F.col("total_rows"), 3)
    label = F.when(band == 1, "High").when(band == 2, "Medium").otherwise("Low")
    return out.select("row_id", "sales", label.alias("sales_band"))


# --------------------------------------------------------------------------- jobs over a table folder
#
# Each function below reads the landed tables from ``base`` (a folder holding
# ``<table>.parquet``) and returns one report. Reports read the clean lines,
# which are recomputed lazily from the raw table; run
# :func:`publish_clean_order_lines` to materialise them once for many reports.


def raw_order_lines(spark, base: str) -> DataFrame:
    from tessera.sources.tables import read_table

    return read_table(spark, base, "order_lines")


def clean_lines(spark, base: str) -> DataFrame:
    """The clean sales table for the order lines under ``base``, written once and read by every report."""
    from tessera.sources.tables import stored_once

    def write(path: str) -> None:
        clean_order_lines(raw_order_lines(spark, base)).write.parquet(path)

    return stored_once(spark, base, "clean_lines", ["order_lines"], write)


def run_clean_order_lines(spark, base: str, path: str | None = None, view_name: str = "sales") -> DataFrame:
    """Write the clean sales table (a fresh folder by default) and register it."""
    table, _ = publish_clean_order_lines(raw_order_lines(spark, base), path or work_path(spark, "clean_lines"), view_name)
    return table


def run_order_line_repeats(spark, base):
    return order_line_repeats(raw_order_lines(spark, base))


def run_sales_validity_counts(spark, base):
    return sales_validity_counts(clean_lines(spark, base))


def run_profit_sign_counts(spark, base):
    return profit_sign_counts(clean_lines(spark, base))


def run_retail_kpis(spark, base):
    return retail_kpis(clean_lines(spark, base))


def run_approx_customer_count(spark, base):
    return approx_customer_count(raw_order_lines(spark, base))


def run_avg_sales_per_order(spark, base):
    return avg_sales_per_order(clean_lines(spark, base))


def run_product_categories(spark, base):
    return product_categories(clean_lines(spark, base))


def run_lines_by_region(spark, base):
    return lines_by_region(clean_lines(spark, base))


def run_sales_by_region(spark, base):
    return sales_by_region(clean_lines(spark, base))


def run_profit_by_region(spark, base):
    return profit_by_region(clean_lines(spark, base))


def run_sales_by_category(spark, base):
    return sales_by_category(clean_lines(spark, base))


def run_monthly_sales(spark, base):
    return monthly_sales(clean_lines(spark, base))


def run_yearly_sales(spark, base):
    return yearly_sales(clean_lines(spark, base))


def run_avg_discount_by_category(spark, base):
    return avg_discount_by_category(clean_lines(spark, base))


def run_segment_tax_rate(spark, base):
    return segment_tax_rate(clean_lines(spark, base))


def run_product_dimension(spark, base):
    return product_dimension(clean_lines(spark, base))


def run_profit_vs_sales(spark, base):
    return profit_vs_sales(clean_lines(spark, base))


def run_profit_margin(spark, base):
    return profit_margin(clean_lines(spark, base))


def run_subcategories_by_line_count(spark, base):
    return subcategories_by_line_count(clean_lines(spark, base))


def run_top_products_by_sales(spark, base):
    return top_products_by_sales(clean_lines(spark, base))


def run_bottom_products_by_profit(spark, base):
    return bottom_products_by_profit(clean_lines(spark, base))


def run_category_profit_extremes(spark, base):
    return category_profit_extremes(clean_lines(spark, base))


def run_top_subcategory(spark, base):
    return top_subcategory(clean_lines(spark, base))


def run_top_customers(spark, base):
    return top_customers(clean_lines(spark, base))


def run_top_named_customers(spark, base):
    return top_named_customers(clean_lines(spark, base))


def run_top_customers_distinct_amounts(spark, base):
    return top_customers_distinct_amounts(clean_lines(spark, base))


def run_customer_category_sales(spark, base):
    return customer_category_sales(clean_lines(spark, base))


def run_product_sales_rank(spark, base):
    return product_sales_rank(clean_lines(spark, base))


def run_region_total_per_line(spark, base):
    return region_total_per_line(clean_lines(spark, base))


def run_running_sales(spark, base):
    return running_sales(clean_lines(spark, base))


def run_expanding_mean_sales(spark, base):
    return expanding_mean_sales(clean_lines(spark, base))


def run_sales_terciles(spark, base):
    return sales_terciles(clean_lines(spark, base))


# --------------------------------------------------------------------------- layout jobs


def busiest_customer(lines: DataFrame) -> DataFrame:
    """One row: the customer_id with the most lines (ties to the smallest id)."""
    counts = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc("customer_id")).limit(1).select("customer_id")


def customer_lines(clustered: DataFrame, customer: str) -> DataFrame:
    """All lines of one customer; the equality filter reaches the Parquet scan."""
    return clustered.where(F.col("customer_id") == customer).select("row_id", "order_id", "order_date", "sales")


def run_compact_order_lines(spark, base):
    """Write the clean lines, then rewrite them as evenly sized files at a new location."""
    from tessera.session import work_path
    from tessera.sources.sinks import compact_table

    src = work_path(spark, "clean_lines")
    publish_clean_order_lines(raw_order_lines(spark, base), src)
    return compact_table(spark, src, work_path(spark, "clean_lines_compacted"))


def run_customer_lookup(spark, base, customer: str | None = None):
    """Cluster the clean lines by customer_id, then fetch one customer's lines from that copy.

    Without ``customer`` the busiest customer is looked up (one small aggregate).
    """
    from tessera.session import work_path
    from tessera.sources.sinks import write_clustered

    lines = clean_lines(spark, base)
    clustered = write_clustered(lines, work_path(spark, "lines_by_customer"), ["customer_id", "row_id"])
    if customer is None:
        customer = busiest_customer(clustered).first()["customer_id"]
    return customer_lines(clustered, customer)


def run_ship_date_anomalies(spark, base):
    return ship_date_anomalies(clean_lines(spark, base))


def run_customer_name_variants(spark, base):
    return customer_name_variants(clean_lines(spark, base))


def run_late_arriving_lines(spark, base):
    return late_arriving_lines(raw_order_lines(spark, base))
