"""Product listings: per-category CSV files with differing columns to one product table.

Input rows carry ``source_file`` (the category is the file name's second-last
'-' token) and the raw text fields of the listing; a field absent from a
file's header is null on all of its rows. :func:`consolidate_listings` parses
the text into numbers in one projection, then removes identical output rows
(one shuffle). Row and column counts per stage are gathered while the result
is written, not by extra count jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import (
    category_from_filename,
    first_decimal,
    first_digits_int,
    integer_text,
    quantity_sold,
    strip_rank_prefix,
)
from tessera.operators.quality import group_medians
from tessera.operators.tables import ensure_columns
from tessera.sources.sinks import CSV_READ, CSV_WRITE, append_counts
from tessera.sources.tables import read_table, stored_once

OUTPUT_COLUMNS = [
    "category_name", "product_title", "rank", "rank_category", "price_usd", "qty_sold", "pct_discount", "color_count",
]
TEXT_FIELDS = [
    "goods_title_link__jump", "goods_title_link", "rank_title", "rank_sub", "price", "selling_proposition",
    "discount", "color_count",
]


def parse_listings(rows: DataFrame) -> DataFrame:
    """One typed output row per listing row (no deduplication)."""
    r = ensure_columns(rows, {c: "string" for c in TEXT_FIELDS})
    return r.select(
        category_from_filename(F.col("source_file")).alias("category_name"),
        F.coalesce("goods_title_link__jump", "goods_title_link").alias("product_title"),
        F.coalesce(first_digits_int(F.col("rank_title")), F.lit(0)).alias("rank"),
        F.coalesce(strip_rank_prefix(F.col("rank_sub")), F.lit("Unknown")).alias("rank_category"),
        first_decimal(F.col("price")).cast("float").alias("price_usd"),
        quantity_sold(F.col("selling_proposition")).alias("qty_sold"),
        F.coalesce(first_decimal(F.col("discount"), thousands=False), F.lit(0)).cast("float").alias("pct_discount"),
        integer_text(F.col("color_count")).alias("color_count"),
    )


def consolidate_listings(rows: DataFrame) -> DataFrame:
    """Parse, then drop identical output rows (deduplication only after projection)."""
    return parse_listings(rows).dropDuplicates()


def publish_listings(rows: DataFrame, path: str, single_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the consolidated listings as CSV with a header; return them and the stage counts.

    The row counts are also logged in ``<path>_counts``. ``single_file`` coalesces to one writer task (only for small outputs).
    """
    loaded, done = Observation("loaded"), Observation("deduplicated")
    observed = rows.observe(loaded, F.count(F.lit(1)).alias("rows"))
    out = consolidate_listings(observed).observe(done, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    n_in, n_out = loaded.get["rows"], done.get["rows"]
    spark = rows.sparkSession
    counts = spark.createDataFrame(
        [("loaded", n_in, len(rows.columns)), ("transformed", n_in, len(OUTPUT_COLUMNS)),
         ("deduplicated", n_out, len(OUTPUT_COLUMNS))],
        "stage string, row_count bigint, column_count int",
    )
    append_counts(spark, {"loaded": n_in, "transformed": n_in, "deduplicated": n_out}, f"{path.rstrip('/')}_counts")
    schema = "category_name string, product_title string, rank int, rank_category string, price_usd float, " \
             "qty_sold int, pct_discount float, color_count int"
    return spark.read.schema(schema).options(**CSV_READ).csv(path), counts


def listing_stage_counts(rows: DataFrame) -> DataFrame:
    """Rows and columns after loading, parsing and deduplication, as a table."""
    n_in = rows.agg(F.count(F.lit(1)).alias("row_count"))
    n_out = consolidate_listings(rows).agg(F.count(F.lit(1)).alias("row_count"))
    width = len(OUTPUT_COLUMNS)
    return (
        n_in.select(F.lit("loaded").alias("stage"), "row_count", F.lit(len(rows.columns)).alias("column_count"))
        .unionByName(n_in.select(F.lit("transformed").alias("stage"), "row_count", F.lit(width).alias("column_count")))
        .unionByName(n_out.select(F.lit("deduplicated").alias("stage"), "row_count", F.lit(width).alias("column_count")))
    )


def listing_category_report(products: DataFrame) -> DataFrame:
    """Size, median price, mean discount, estimated sales and best seller of every category of consolidated listings."""
    both = F.col("price_usd").cast("double") * F.col("qty_sold")
    sold = F.when(F.col("product_title").isNotNull() & F.col("qty_sold").isNotNull(), F.struct(-F.col("qty_sold"), "product_title"))
    figures = products.groupBy("category_name").agg(
        F.count("*").alias("products"), F.avg("pct_discount").alias("avg_discount"), F.coalesce(F.sum("qty_sold"), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum(both), F.lit(0.0)).alias("estimated_sales"), F.min(sold).alias("best"),
    )
    medians = group_medians(products, "category_name", "price_usd").withColumnRenamed("median", "median_price")
    return figures.join(medians, "category_name", "left").select(
        "category_name", "products", "median_price", "avg_discount", "units_sold", "estimated_sales", F.col("best.product_title").alias("best_seller")
    )


# --------------------------------------------------------------------------- jobs over a table folder


def run_consolidate_listings(spark: SparkSession, base: str) -> DataFrame:
    """Consolidate the listing rows and write them as CSV to a work folder."""
    from tessera.session import work_path

    table, _ = publish_listings(read_table(spark, base, "listing_rows"), work_path(spark, "listings"))
    return table


def run_listing_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    return listing_stage_counts(read_table(spark, base, "listing_rows"))


def run_listing_category_report(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "listing_rows")
    return listing_category_report(stored_once(spark, base, "listings", ["listing_rows"], lambda path: consolidate_listings(rows).write.parquet(path)))
