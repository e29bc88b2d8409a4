"""Named sales tables that later jobs read and add to.

:func:`load_delivery` keeps one sales table up to date from deliveries of raw
order lines. Every stored line carries a digest of its values as delivered, so a
line that comes again, in a later delivery or because a load is repeated, is
recognised even though money was rounded. The table is bucketed by that digest:
a delivery is compared with it by a join that moves the delivery only.

:func:`build_star` writes the sales, customers and products tables that reports
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.retail import CLEAN_COLUMNS, KEY_COLUMNS, clean_lines, drop_repeats_ignoring, typed_columns
from tessera.session import work_path
from tessera.sources.sinks import create_bucketed_table, save_table

DIGEST = "line_digest"
STAR_TABLES = {"sales": "star_sales", "customers": "star_customers", "products": "star_products"}


def line_digest() -> Column:
    """SHA-256 of all values of a raw order line but its row id; nulls equal nulls, and 0.0 equals -0.0."""
    numbers = {c: F.col(c) + 0 for c in ("sales", "discount", "profit")}
    values = F.struct(*[numbers.get(c, F.col(c)).alias(c) for c in KEY_COLUMNS])
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "true"}), 256))


def load_delivery(delivery: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Add the lines of ``delivery`` that are new to the named table, making it if needed; return the table's clean lines.

    A line is a repeat if it equals, in everything but ``row_id``, one that is
    already stored or one with a lower ``row_id`` in the same delivery. The new
    lines are committed in one write together with their digests, so a load
    that failed or was sent twice can be run again and changes nothing.
    ``path`` is where a new table's files go (default: the warehouse).
    """
    spark = delivery.sparkSession
    fresh = drop_repeats_ignoring(delivery.select(*CLEAN_COLUMNS), "row_id").withColumn(DIGEST, line_digest())
    typed = [*typed_columns(), F.col(DIGEST)]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fresh.select(*typed).schema)
    stored = create_bucketed_table(spark, table, columns, DIGEST, path)
    fresh.join(stored.select(DIGEST).hint("merge"), DIGEST, "left_anti").select(*typed).write.insertInto(table)
    return spark.table(table).select(*CLEAN_COLUMNS)


def build_star(lines: DataFrame, tables: dict[str, str] | None = None, folder: str | None = None) -> DataFrame:
    """Write clean lines as three named tables and return the sales lines joined with both others.

    A customer's name and segment, and a product's name, category and
    sub-category, are those of its line with the latest order date, the highest
    ``row_id`` among several, nulls included. Each table replaces its earlier
    copy; its files go to ``folder`` if one is given, else to the warehouse.
    """
    names = tables or STAR_TABLES
    place = lambda part: folder and f"{folder.rstrip('/')}/{part}"
    latest = F.struct("order_date", "row_id")

    def dimension(key: str, columns: list[str]) -> DataFrame:
        return lines.groupBy(key).agg(F.max_by(F.struct(*columns), latest).alias("last")).select(key, "last.*")

    customers = save_table(dimension("customer_id", ["customer_name", "segment"]), names["customers"], path=place("customers"))
    products = save_table(dimension("product_id", ["product_name", "category", "sub_category"]), names["products"], path=place("products"))
    facts = lines.drop("customer_name", "segment", "product_name", "category", "sub_category")
    sales = save_table(facts, names["sales"], path=place("sales"))
    return sales.join(customers, "customer_id").join(products, "product_id").select(
        "row_id", "order_date", "customer_id", "customer_name", "segment", "product_id", "product_name", "category", "sub_category", "sales"
    )


def run_build_sales_star(spark: SparkSession, base: str) -> DataFrame:
    """The star of the clean lines in ``base``, as tables star_sales, star_customers and star_products."""
    return build_star(clean_lines(spark, base), folder=work_path(spark, "sales-star"))
