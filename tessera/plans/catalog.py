"""Book catalogue: dated JSON pages to a typed catalog, dashboard figures and checks.

Input ``book_pages`` has one row per landed file: ``path``
(``raw/books/<yyyy-MM-dd>/data_page_<n>.json``), ``landed_at`` and ``content``,
a JSON array of records (``title``, ``price``, ``availability``, ``rating``,
and ``link`` or ``url``).

Each file is parsed once with Spark's VARIANT type (``try_parse_json``): an
unreadable file or a top-level object becomes a reject instead of a null row,
and record fields keep their JSON types for the mixed-type checks. Files are
independent, so parsing is spread over all tasks; a file's records are
exploded in the task that read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import (
    CATALOGUE_BASE_URL,
    absolute_url,
    digits_to_price,
    file_stem,
    id_from_link,
    in_stock_flag,
    rating_from_word,
)
from tessera.functions.json import json_type, parse_document
from tessera.sources.sinks import CSV_READ, CSV_WRITE
from tessera.sources.tables import read_table, stored_once

CATALOG_COLUMNS = [
    "book_id", "title", "price", "rating", "availability", "url", "page_number", "source_date", "ingestion_time",
]
RECORD_FIELDS = ["title", "price", "availability", "rating", "link", "url"]


def _now_to_second() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


# --------------------------------------------------------------------------- pages and records


def dated_pages(pages: DataFrame) -> DataFrame:
    """Files in a yyyy-MM-dd folder, with source_date, page_number and parsed content.

    ``doc`` is the parsed document (NULL when the text is not JSON) and
    ``records`` its elements when it is an array (NULL otherwise).
    """
    folder = F.element_at(F.split("path", "/"), -2)
    source_date = F.when(
        folder.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(folder, F.lit("yyyy-MM-dd")).cast("date")
    )
    digits = F.nullif(F.regexp_extract(file_stem(F.col("path")), r"(\d+)", 1), F.lit(""))
    page_number = F.nullif(digits.try_cast("int"), F.lit(0))
    doc = parse_document(F.col("content"))
    return (
        pages.select("path", "landed_at", "content", source_date.alias("source_date"), page_number.alias("page_number"))
        .where(F.col("source_date").isNotNull())
        .withColumn("doc", doc)
        .withColumn("records", F.try_variant_get("doc", "$", "array<variant>"))
        .drop("content")
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Dated files that are not valid JSON ('invalid_json') or not an array ('not_array')."""
    return _rejects_of(dated_pages(pages))


def _rejects_of(d: DataFrame) -> DataFrame:
    reason = F.when(F.col("doc").isNull(), "invalid_json").when(F.col("records").isNull(), "not_array")
    return d.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of every readable page, with its position in the file."""
    return _records_of(dated_pages(pages))


def _records_of(dated: DataFrame) -> DataFrame:
    d = dated.where(F.col("records").isNotNull())
    return d.select(
        "path", "landed_at", "source_date", "page_number", F.posexplode("records").alias("position", "record")
    )


def _field(name: str) -> Column:
    return F.try_variant_get("record", f"$.{name}", "string")


def parse_records(records: DataFrame, ingestion_time: dt.datetime | None = None, base: str = CATALOGUE_BASE_URL) -> DataFrame:
    """Typed catalog rows from raw records; keeps path, landed_at and position."""
    when = ingestion_time or _now_to_second()
    link = F.coalesce(_field("link"), _field("url"))
    return records.select(
        id_from_link(link).alias("book_id"),
        _field("title").alias("title"),
        digits_to_price(_field("price")).alias("price"),
        rating_from_word(_field("rating")).alias("rating"),
        in_stock_flag(_field("availability")).alias("availability"),
        absolute_url(link, base).alias("url"),
        "page_number",
        "source_date",
        F.lit(when).cast("timestamp").alias("ingestion_time"),
        "path",
        "landed_at",
        "position",
    )


def clean_catalog(pages: DataFrame, ingestion_time: dt.datetime | None = None, base: str = CATALOGUE_BASE_URL) -> DataFrame:
    """One typed row per record of every readable dated page; repeats kept."""
    return parse_records(page_records(pages), ingestion_time, base).select(*CATALOG_COLUMNS)


def raw_records_json(pages: DataFrame) -> DataFrame:
    """The raw records as one JSON text per row, ready for a JSON Lines sink."""
    return page_records(pages).select(
        "path", "source_date", "page_number", "position", F.to_json("record").alias("record")
    )


def publish_catalog(
    pages: DataFrame, out: str, ingestion_time: dt.datetime | None = None, base: str = CATALOGUE_BASE_URL
) -> DataFrame:
    """Write raw records (JSON Lines), the catalog (CSV, header) and rejected files.

    Returns the catalog read back from its CSV folder, typed.
    """
    # Each output re-reads the pages: measured, keeping the parsed pages in
    # memory did not pay for itself (parsing is cheaper than caching it).
    dated = dated_pages(pages)
    records = _records_of(dated)
    records.select(F.to_json("record").alias("value")).write.mode("overwrite").text(f"{out}/records")
    catalog = parse_records(records, ingestion_time, base).select(*CATALOG_COLUMNS)
    catalog.write.mode("overwrite").options(**CSV_WRITE).csv(f"{out}/catalog")
    _rejects_of(dated).write.mode("overwrite").parquet(f"{out}/rejected")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in catalog.schema.fields)
    return pages.sparkSession.read.schema(schema).options(**CSV_READ).csv(f"{out}/catalog")


# --------------------------------------------------------------------------- dashboard figures


def filter_catalog(
    catalog: DataFrame,
    price_lo: float | None = None,
    price_hi: float | None = None,
    min_rating: int = 1,
    stock: str = "all",
) -> DataFrame:
    """The dashboard filter. With no price bounds, the bounds are the observed
    minimum and maximum price; a null price then fails unless min == max, in
    which case no price test applies. ``stock`` is 'all', 'in' or 'out'.
    """
    price = F.col("price")
    if price_lo is None or price_hi is None:
        bounds = F.broadcast(catalog.agg(F.min("price").alias("_lo"), F.max("price").alias("_hi")))  # one row
        lo = F.lit(price_lo) if price_lo is not None else F.col("_lo")
        hi = F.lit(price_hi) if price_hi is not None else F.col("_hi")
        same = F.col("_lo").isNull() | (F.col("_lo") == F.col("_hi"))
        price_ok = same | price.between(lo, hi)
        out = catalog.crossJoin(bounds).where(F.coalesce(price_ok, F.lit(False))).drop("_lo", "_hi")
    else:
        out = catalog.where(price.between(price_lo, price_hi))
    out = out.where(F.col("rating") >= min_rating)
    if stock == "in":
        out = out.where(F.col("availability") == 1)
    elif stock == "out":
        out = out.where(F.col("availability") == 0)
    elif stock != "all":
        raise ValueError(f"stock must be 'all', 'in' or 'out', not {stock!r}")
    return out


def catalog_overview(catalog: DataFrame, **filters) -> DataFrame:
    rows = filter_catalog(catalog, **filters)
    return rows.agg(
        F.count(F.lit(1)).alias("book_count"),
        F.avg("price").alias("avg_price"),
        F.avg("rating").cast("double").alias("avg_rating"),
        (F.avg("availability") * 100).cast("double").alias("pct_in_stock"),
    )


def top_rated_books(catalog: DataFrame, k: int = 10, **filters) -> DataFrame:
    order = [
        F.desc("rating"), F.desc_nulls_last("price"), F.asc_nulls_last("book_id"), F.asc("source_date"),
        F.asc_nulls_last("page_number"), F.asc("title"),
    ]
    top = filter_catalog(catalog, **filters).orderBy(*order).limit(k)
    from pyspark.sql import Window

    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "title", "price", "rating", "availability", "url",
    )


def rating_counts(catalog: DataFrame, **filters) -> DataFrame:
    return filter_catalog(catalog, **filters).groupBy("rating").agg(F.count(F.lit(1)).alias("book_count"))


def price_histogram(catalog: DataFrame, bins: int = 20, **filters) -> DataFrame:
    """Equal-width price bins over [min, max]; the maximum falls in the last bin.

    Every bin 1..bins appears, empty ones with 0. With min = max all prices are
    in bin 1.
    """
    priced = filter_catalog(catalog, **filters).where(F.col("price").isNotNull())
    bounds = F.broadcast(priced.agg(F.min("price").alias("lo"), F.max("price").alias("hi")))  # one row
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("price") - F.col("lo")) / w) + 1)
    ).cast("int")
    counts = priced.crossJoin(bounds).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("book_count"))
    spark = catalog.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(bounds)
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lower_edge"),
            (F.col("lo") + F.col("bin") * w).alias("upper_edge"),
            F.coalesce("book_count", F.lit(0)).cast("bigint").alias("book_count"),
        )
        .where(F.col("lower_edge").isNotNull())
    )


# Price tiers of the dashboard: name, exclusive lower bound, inclusive upper bound.
PRICE_TIERS = [("Budget", 0.0, 20.0), ("Mid-Range", 20.0, 40.0), ("Premium", 40.0, None)]


def price_tiers(catalog: DataFrame, **filters) -> DataFrame:
    price = F.col("price")
    tier = F.lit(None).cast("string")
    for name, lo, hi in reversed(PRICE_TIERS):
        cond = (price > lo) if hi is None else ((price > lo) & (price <= hi))
        tier = F.when(cond, F.lit(name)).otherwise(tier)
    counts = filter_catalog(catalog, **filters).groupBy(tier.alias("tier")).agg(F.count(F.lit(1)).alias("n"))
    names = catalog.sparkSession.createDataFrame([(t[0], i) for i, t in enumerate(PRICE_TIERS)], "tier string, _i int")
    return (
        F.broadcast(names)
        .join(counts, "tier", "left")
        .orderBy("_i")
        .select("tier", F.coalesce("n", F.lit(0)).cast("bigint").alias("book_count"))
    )


# --------------------------------------------------------------------------- current catalog (upsert)

CURRENT_COLUMNS = ["book_id", "title", "price", "rating", "availability", "url", "source_date"]


def latest_per_book(rows: DataFrame) -> DataFrame:
    """One row per book_id: latest source_date, then latest landed_at, then later position.

    A ``max_by`` aggregate, partial per task, so a book scraped on many pages
    is reduced before the shuffle.
    """
    version = F.struct("source_date", "landed_at", "position")
    payload = F.struct(*[c for c in CURRENT_COLUMNS if c != "book_id"], "landed_at", "position")
    return (
        rows.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.max_by(payload, version).alias("_r"))
        .select("book_id", "_r.*")
    )


def current_book_catalog(pages: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge newly parsed pages into the current catalog (with its version columns).

    ``current`` holds ``CURRENT_COLUMNS`` plus ``landed_at`` and ``position``;
    a book's row changes only when a later record arrives.
    """
    incoming = parse_records(page_records(pages)).select(*CURRENT_COLUMNS, "landed_at", "position")
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_per_book(merged)


def merge_current_catalog(pages: DataFrame, current_path: str | None, out_path: str) -> DataFrame:
    """Merge parsed pages into the stored current catalog and write the new version.

    ``current_path`` holds the previous version (or None for the first run);
    the merged table is written to ``out_path``, never over the table read.
    """
    spark = pages.sparkSession
    current = spark.read.parquet(current_path) if current_path else None
    current_book_catalog(pages, current).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def book_price_history(rows: DataFrame) -> DataFrame:
    """One row per book and period in which its price and availability stayed the same.

    ``rows`` are parsed records with their file. Each book has one observation
    per date, from the file that landed last (then the greatest path), the last
    record in it. Dates without an observation don't end a period; null prices
    equal each other. ``price_change`` is the difference from the period before.
    A book has at most one observation per date, so its windows stay small.
    """
    latest = F.max_by(F.struct("price", "availability"), F.struct("landed_at", "path", "position"))
    seen = rows.where("book_id is not null").groupBy("book_id", "source_date").agg(latest.alias("now")).select("book_id", "source_date", "now.*")
    in_order = Window.partitionBy("book_id").orderBy("source_date")
    before = F.lag(F.struct("price", "availability")).over(in_order)
    begins = ~before.eqNullSafe(F.struct("price", "availability"))
    numbered = seen.withColumn("begins", begins).withColumn("period", F.sum(F.col("begins").cast("int")).over(in_order).cast("int"))
    periods = numbered.groupBy("book_id", "period").agg(
        F.first("price").alias("price"), F.first("availability").alias("availability"),
        F.min("source_date").alias("first_seen"), F.max("source_date").alias("last_seen"), F.count("*").alias("observations"),
    )
    return periods.withColumn("price_change", F.col("price") - F.lag("price").over(Window.partitionBy("book_id").orderBy("period")))


# --------------------------------------------------------------------------- record checks


def record_fields(pages: DataFrame) -> DataFrame:
    """(record id, field, JSON type) for every non-null field value of every record."""
    rec = page_records(pages).select("path", "position", F.try_variant_get("record", "$", "map<string,variant>").alias("m"))
    return rec.select("path", "position", F.explode("m").alias("field", "value")).select(
        "path", "position", "field", json_type(F.col("value")).alias("json_type")
    ).where(F.col("json_type").isNotNull())


def mixed_type_fields(pages: DataFrame) -> DataFrame:
    """Fields whose non-null values come in two or more JSON types, with the types."""
    types = record_fields(pages).select("field", "json_type").distinct()
    return (
        types.groupBy("field")
        .agg(F.sort_array(F.collect_list("json_type")).alias("types"))
        .where(F.size("types") >= 2)
    )


def validate_book_records(pages: DataFrame) -> DataFrame:
    """Nulls per field, duplicate records and mixed-type fields, as (check, field, value).

    Records are compared on the JSON text of the six fields, so a number and
    its text are different values; absent and null are the same.
    """
    recs = page_records(pages)

    def text(f: str) -> Column:
        v = F.try_variant_get("record", f"$.{f}", "variant")
        return F.when(v.isNull() | F.is_variant_null(v), F.lit(None)).otherwise(F.to_json(v))

    fields = recs.select(*[text(f).alias(f) for f in RECORD_FIELDS])
    nulls = fields.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in RECORD_FIELDS])
    null_rows = nulls.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("n")) for f in RECORD_FIELDS])).alias("r")
    ).select(F.lit("nulls").alias("check"), "r.field", F.col("r.n").cast("string").alias("value")).where(F.col("r.n") > 0)
    dups = (
        fields.groupBy(*RECORD_FIELDS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_d"))
        .select(F.lit("duplicates").alias("check"), F.lit(None).cast("string").alias("field"), F.col("_d").cast("string").alias("value"))
    )
    mixed = mixed_type_fields(pages).select(
        F.lit("mixed_types").alias("check"), "field", F.array_join("types", ",").alias("value")
    )
    return null_rows.unionByName(dups).unionByName(mixed)


# --------------------------------------------------------------------------- jobs over a table folder


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_pages")


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    """The typed catalog of the pages under ``base``, written once and read by every dashboard figure."""
    return stored_once(spark, base, "catalog_rows", ["book_pages"], lambda path: clean_catalog(_pages(spark, base)).write.parquet(path))


def run_clean_catalog(spark, base):
    """Parse the pages, write records, catalog and rejects to a work folder, return the catalog."""
    from tessera.session import work_path

    return publish_catalog(_pages(spark, base), work_path(spark, "book_catalog"))


def run_rejected_pages(spark, base):
    return rejected_pages(_pages(spark, base))


def run_catalog_overview(spark, base):
    return catalog_overview(_catalog(spark, base))


def run_top_rated_books(spark, base):
    return top_rated_books(_catalog(spark, base))


def run_rating_counts(spark, base):
    return rating_counts(_catalog(spark, base))


def run_price_histogram(spark, base):
    return price_histogram(_catalog(spark, base))


def run_price_tiers(spark, base):
    return price_tiers(_catalog(spark, base))


def run_current_book_catalog(spark, base):
    """Merge the pages into a first version of the stored current catalog."""
    from tessera.session import work_path

    return merge_current_catalog(_pages(spark, base), None, work_path(spark, "current_books")).select(*CURRENT_COLUMNS)


def run_mixed_type_fields(spark, base):
    return mixed_type_fields(_pages(spark, base))


def run_validate_book_records(spark, base):
    return validate_book_records(_pages(spark, base))


def run_book_price_history(spark, base):
    return book_price_history(parse_records(page_records(_pages(spark, base))))
