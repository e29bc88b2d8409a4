"""Weather feeds: two JSON payload tables to bronze checks, a silver daily table and gold summaries.

Inputs, one row per landed payload: ``path``
(``bronze/<feed>/<city>/<year>/<city>_<year>.json``), ``landed_at`` and
``payload``. A path landed twice is a re-fetch: only its latest landing counts.

* the *array feed* holds ``daily``: parallel arrays, one per measure, indexed
  like ``daily.time``;
* the *map feed* holds ``properties.parameter``: measure -> (yyyyMMdd -> value).

Both are flattened natively (VARIANT parsing, ``arrays_zip`` + ``inline``)
into canonical daily rows, then reconciled with ONE full outer join on
(city, date) for all cities and years, primary (array feed) values first.
Measures are bound by key name, never by position, and a missing measure or a
short array gives NULLs instead of failing the payload. Values are kept as
given: fill values such as -999.0 are numbers and units are not converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import has_key, is_json_object, json_number, parse_document
from tessera.functions.text import path_segment
from tessera.session import shuffle_partitions
from tessera.sources.tables import read_table, stored_once

ARRAY_FEED = "array_feed"
MAP_FEED = "map_feed"

# Required data key of each feed (presence only).
REQUIRED_KEY = {ARRAY_FEED: "$.daily", MAP_FEED: "$.properties.parameter"}

# Array feed measures, source name -> canonical silver name, in request order.
ARRAY_MEASURES = {
    "weather_code": "weather_code",
    "temperature_2m_mean": "temperature_mean",
    "temperature_2m_max": "temperature_max",
    "temperature_2m_min": "temperature_min",
    "apparent_temperature_mean": "apparent_temperature",
    "precipitation_sum": "precipitation",
    "rain_sum": "rain_sum",
    "snowfall_sum": "snowfall_sum",
    "precipitation_hours": "precipitation_hours",
    "relative_humidity_2m_mean": "relative_humidity",
    "wind_speed_10m_mean": "wind_speed_mean",
    "wind_speed_10m_max": "wind_speed_max",
    "wind_gusts_10m_max": "wind_gusts_max",
    "wind_direction_10m_dominant": "wind_direction",
    "cloud_cover_mean": "cloud_cover",
    "sunshine_duration": "sunshine_duration",
    "shortwave_radiation_sum": "shortwave_radiation",
    "pressure_msl_mean": "pressure_msl",
    "daylight_duration": "daylight_duration",
}
ARRAY_TIMES = ["sunrise", "sunset"]

# Map feed measures, source name -> canonical silver name, in request order.
MAP_MEASURES = {
    "T2M": "temperature_mean",
    "T2M_MAX": "temperature_max",
    "T2M_MIN": "temperature_min",
    "PRECTOTCORR": "precipitation",
    "ALLSKY_SFC_SW_DWN": "shortwave_radiation",
    "RH2M": "relative_humidity",
    "T2MDEW": "dew_point_temperature",
    "PS": "surface_pressure",
    "CLOUD_AMT": "cloud_cover",
    "TS": "surface_temperature",
}

# Measures requested per feed when back-filling, comma-joined in this order.
REQUEST_MEASURES = {
    ARRAY_FEED: "weather_code,temperature_2m_mean,temperature_2m_max,temperature_2m_min,apparent_temperature_mean,"
    "precipitation_sum,rain_sum,snowfall_sum,precipitation_hours,relative_humidity_2m_mean,wind_speed_10m_mean,"
    "wind_speed_10m_max,wind_gusts_10m_max,wind_direction_10m_dominant,cloud_cover_mean,sunshine_duration,"
    "shortwave_radiation_sum,pressure_msl_mean,sunrise,sunset,daylight_duration",
    MAP_FEED: "T2M,T2M_MAX,T2M_MIN,PRECTOTCORR,ALLSKY_SFC_SW_DWN,RH2M,T2MDEW,PS,CLOUD_AMT,TS",
}
# Request date format per feed.
DATE_FORMAT = {ARRAY_FEED: "yyyy-MM-dd", MAP_FEED: "yyyyMMdd"}

ARRAY_COLUMNS = [
    "city", "date", "year", "month", "time_zone", "weather_code", "temperature_mean", "temperature_max",
    "temperature_min", "apparent_temperature", "precipitation", "rain_sum", "snowfall_sum", "precipitation_hours",
    "relative_humidity", "wind_speed_mean", "wind_speed_max", "wind_gusts_max", "wind_direction", "cloud_cover",
    "sunshine_duration", "shortwave_radiation", "pressure_msl", "daylight_duration", "sunrise", "sunset",
]
MAP_COLUMNS = [
    "city", "date", "year", "month", "temperature_mean", "temperature_max", "temperature_min", "precipitation",
    "shortwave_radiation", "relative_humidity", "dew_point_temperature", "surface_pressure", "cloud_cover",
    "surface_temperature",
]
SHARED = [
    "temperature_mean", "temperature_max", "temperature_min", "precipitation", "relative_humidity", "cloud_cover",
    "shortwave_radiation",
]
PRIMARY_ONLY = [
    "time_zone", "apparent_temperature", "pressure_msl", "wind_speed_mean", "wind_speed_max", "wind_gusts_max",
    "wind_direction", "weather_code", "rain_sum", "snowfall_sum", "precipitation_hours", "sunshine_duration",
    "daylight_duration", "sunrise", "sunset",
]
SECONDARY_ONLY = ["dew_point_temperature", "surface_pressure", "surface_temperature"]
SILVER_COLUMNS = ["city", "date", "year", "month"] + SHARED + PRIMARY_ONLY + SECONDARY_ONLY
# What the feeds send for a missing value.
FILL_VALUE = -999.0
# Most parts that landings are dealt into. Up to this many, Spark's default settings write a shuffle row by row;
# with more, a task first holds all the payloads that it read.
LANDING_PARTS = 200


# --------------------------------------------------------------------------- bronze


def latest_landings(feed: DataFrame) -> DataFrame:
    """One row per path: its latest landing (a re-fetch replaces earlier ones).

    The landings are first dealt out by path and time, since a feed stored as one
    large file would else be sorted in one task. The ``max_by`` aggregate is then
    combined per task before its own shuffle, so a path landed many times does not
    gather all its payloads in one place.
    """
    parts = [LANDING_PARTS] if shuffle_partitions(feed.sparkSession) > LANDING_PARTS else []
    return (
        feed.repartition(*parts, "path", "landed_at")
        .groupBy("path")
        .agg(F.max_by(F.struct("landed_at", "payload"), F.col("landed_at")).alias("_l"))
        .select("path", "_l.landed_at", "_l.payload")
    )


def parsed_landings(feed: DataFrame, name: str) -> DataFrame:
    """Latest landings with city, year, the parsed document and its validity."""
    latest = latest_landings(feed)
    # Exploding an array of one document keeps a later filter from parsing the text once more per condition.
    parsed = latest.select("*", F.explode(F.array(parse_document(F.col("payload")))).alias("doc"))
    is_object = is_json_object(F.col("payload"), F.col("doc"))
    return parsed.select(
        "path",
        "landed_at",
        "payload",
        path_segment(F.col("path"), 3).alias("city"),
        path_segment(F.col("path"), 4).try_cast("int").alias("year"),
        "doc",
        is_object.alias("is_object"),
        (is_object & has_key(F.col("doc"), REQUIRED_KEY[name])).alias("valid"),
    )


def invalid_payloads(array_feed: DataFrame, map_feed: DataFrame) -> DataFrame:
    """Latest landings that are not JSON objects or lack the feed's required key."""
    out = []
    for name, feed in ((ARRAY_FEED, array_feed), (MAP_FEED, map_feed)):
        p = parsed_landings(feed, name)
        out.append(p.where(~F.col("valid")).select(F.lit(name).alias("feed"), "path", "landed_at"))
    return out[0].unionByName(out[1])


# --------------------------------------------------------------------------- normalisation


def normalize_array_feed(array_feed: DataFrame) -> DataFrame:
    """Latest valid array-feed payloads to one canonical row per city and day.

    The measure arrays are read by name with ``from_json`` as arrays of text
    (a number keeps its digits, 'n/a' stays text, a nested value becomes its
    JSON text) and each element is cast afterwards, so one bad element nulls
    only itself and a missing measure only its column.
    """
    p = parsed_landings(array_feed, ARRAY_FEED).where("valid")
    names = ["time"] + list(ARRAY_MEASURES) + ARRAY_TIMES
    schema = "struct<timezone_abbreviation:string, daily:struct<" + ", ".join(f"`{n}`:array<string>" for n in names) + ">>"
    empty = F.array().cast("array<string>")
    parsed = p.select("city", F.from_json("payload", schema).alias("_j"))
    columns = parsed.select(
        "city",
        F.col("_j.timezone_abbreviation").alias("time_zone"),
        *[F.coalesce(F.col(f"_j.daily.`{n}`"), empty).alias(f"a{i}") for i, n in enumerate(names)],
    )
    # One element per index of daily.time: longer measure arrays are cut to its
    # length, shorter ones are padded with NULL by arrays_zip.
    zipped = columns.select(
        "city", "time_zone",
        F.slice(F.arrays_zip(*[F.col(f"a{i}") for i in range(len(names))]), F.lit(1), F.size("a0")).alias("_z"),
    )
    days = zipped.select("city", "time_zone", F.explode("_z").alias("_d"))
    date = F.col("_d.a0").try_cast("date")
    cols = {"city": F.col("city"), "date": date, "time_zone": F.col("time_zone")}
    for i, (src, dst) in enumerate(ARRAY_MEASURES.items(), start=1):
        cols[dst] = F.nullif(F.col(f"_d.a{i}").try_cast("double"), F.lit(float("nan")))
    for j, src in enumerate(ARRAY_TIMES, start=1 + len(ARRAY_MEASURES)):
        cols[src] = F.col(f"_d.a{j}").try_cast("timestamp_ntz")
    flat = days.select(*[c.alias(n) for n, c in cols.items()])
    return flat.withColumns(
        {"year": F.year("date").cast("int"), "month": F.month("date").cast("int")}
    ).select(*ARRAY_COLUMNS)


def normalize_map_feed(map_feed: DataFrame) -> DataFrame:
    """Latest valid map-feed payloads to one row per city and date key (union over measures).

    Every payload is laid out on its own, so a task holds one payload's cells at
    a time. The date keys of all measures are united, each measure is padded with
    NULL for the keys that it lacks and sorted by key, and then the measures lie
    side by side. This takes no lookup of every date in every measure's map.
    """
    p = parsed_landings(map_feed, MAP_FEED).where("valid")
    no_days = F.from_json(F.lit("{}"), "map<string,string>")
    series = {f"m{i}": F.coalesce(F.try_variant_get("doc", f"$.properties.parameter.{src}", "map<string,string>"), no_days) for i, src in enumerate(MAP_MEASURES)}
    measures = p.select("city", *[c.alias(m) for m, c in series.items()])
    keyed = measures.select("*", F.array_sort(F.array_distinct(F.flatten(F.array(*[F.map_keys(m) for m in series])))).alias("k"))

    def padded(m: str) -> Column:
        absent = F.transform(F.array_except("k", F.map_keys(m)), lambda k: F.struct(k.alias("key"), F.lit(None).cast("string").alias("value")))
        return F.sort_array(F.concat(F.map_entries(m), absent))["value"]

    columns = keyed.select("city", "k", *[padded(m).alias(m) for m in series])
    days = columns.select("city", F.explode(F.arrays_zip("k", *series)).alias("_d"))
    date = F.try_to_timestamp(F.col("_d.k"), F.lit("yyyyMMdd")).cast("date")
    flat = days.select(
        "city", date.alias("date"), *[F.col(f"_d.{m}").try_cast("double").alias(dst) for m, dst in zip(series, MAP_MEASURES.values())]
    )
    return flat.withColumns(
        {"year": F.year("date").cast("int"), "month": F.month("date").cast("int")}
    ).select(*MAP_COLUMNS)


# --------------------------------------------------------------------------- silver


def merge_with_fallback(primary: DataFrame, secondary: DataFrame, keys: list[str], shared: list[str]) -> DataFrame:
    """Full outer join on ``keys``; each shared column takes the primary value, else the secondary.

    Columns found on one side only pass through (NULL where that side lacks the key).
    """
    p = primary.select(*keys, *[F.col(c).alias(f"_p_{c}") if c in shared else F.col(c) for c in primary.columns if c not in keys])
    s = secondary.select(*keys, *[F.col(c).alias(f"_s_{c}") if c in shared else F.col(c) for c in secondary.columns if c not in keys])
    joined = p.join(s, keys, "full_outer")
    merged = {c: F.coalesce(F.col(f"_p_{c}"), F.col(f"_s_{c}")) for c in shared}
    return joined.withColumns(merged).drop(*[f"_p_{c}" for c in shared], *[f"_s_{c}" for c in shared])


def build_silver(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """One row per (city, date) in either feed; shared measures primary-first."""
    p = primary.drop("year", "month")
    s = secondary.drop("year", "month")
    merged = merge_with_fallback(p, s, ["city", "date"], SHARED)
    return merged.withColumns({"year": F.year("date").cast("int"), "month": F.month("date").cast("int")}).select(
        *SILVER_COLUMNS
    )


def missing_city_years(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """City-years present in one feed only, with the feed that lacks them."""
    a = primary.select("city", "year").distinct().withColumn("_a", F.lit(True))
    m = secondary.select("city", "year").distinct().withColumn("_m", F.lit(True))
    both = a.join(m, ["city", "year"], "full_outer")
    return both.where(F.col("_a").isNull() | F.col("_m").isNull()).select(
        "city", "year", F.when(F.col("_a").isNull(), F.lit(ARRAY_FEED)).otherwise(F.lit(MAP_FEED)).alias("missing_feed")
    )


def publish_silver(array_feed: DataFrame, map_feed: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate, flatten, merge and overwrite silver at ``path`` partitioned by year.

    Payloads that are not valid go to ``<path>_quarantine`` and city-years that
    one feed lacks to ``<path>_missing``. Returns the three tables read back.
    """
    spark, path = array_feed.sparkSession, path.rstrip("/")
    # Kept for the list of missing city-years, which would else flatten all payloads again.
    primary, secondary = normalize_array_feed(array_feed).persist(), normalize_map_feed(map_feed).persist()
    try:
        # Rows of one year come together first, else every task writes a file for each year.
        build_silver(primary, secondary).hint("rebalance", F.col("year")).write.mode("overwrite").partitionBy("year").parquet(path)
        missing_city_years(primary, secondary).write.mode("overwrite").parquet(f"{path}_missing")
    finally:
        primary.unpersist()
        secondary.unpersist()
    silver = spark.read.parquet(path).select(*SILVER_COLUMNS)
    invalid_payloads(array_feed, map_feed).write.mode("overwrite").parquet(f"{path}_quarantine")
    return silver, spark.read.parquet(f"{path}_quarantine"), spark.read.parquet(f"{path}_missing")


def feed_overlap_counts(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Per city and year: days in both feeds, in the array feed only, in the map feed only."""
    a = primary.select("city", "date").distinct().withColumn("_a", F.lit(1))
    m = secondary.select("city", "date").distinct().withColumn("_m", F.lit(1))
    both = a.join(m, ["city", "date"], "full_outer")
    return both.groupBy("city", F.year("date").cast("int").alias("year")).agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_m").isNotNull()).alias("days_both"),
        F.count_if(F.col("_m").isNull()).alias("days_array_only"),
        F.count_if(F.col("_a").isNull()).alias("days_map_only"),
    )


# --------------------------------------------------------------------------- gold


def feed_agreement(primary: DataFrame, secondary: DataFrame, fill: float = FILL_VALUE) -> DataFrame:
    """Per city and shared measure: days that both feeds have, mean difference (primary minus secondary) and correlation.

    Nulls and the fill value count as missing. Cities without a common date are
    left out. A series with fewer than two different values has no correlation.
    """
    measure = lambda side, m: F.nullif(F.col(f"{side}.{m}"), F.lit(fill))
    both = primary.alias("a").join(secondary.alias("b"), ["city", "date"])
    cells = both.select("city", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), measure("a", m).alias("x"), measure("b", m).alias("y")) for m in SHARED])).alias("c"))
    known = cells.select("city", "c.measure", F.when(F.col("c.y").isNotNull(), F.col("c.x")).alias("x"), F.when(F.col("c.x").isNotNull(), F.col("c.y")).alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return known.groupBy("city", "measure").agg(
        F.count("x").alias("days"), F.avg(F.col("x") - F.col("y")).alias("mean_difference"), F.avg(F.abs(F.col("x") - F.col("y"))).alias("mean_abs_difference"),
        F.when(varies, F.covar_pop("x", "y") / (F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"),
    )


def city_year_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("city", "year").agg(
        F.avg("temperature_mean").alias("average_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.avg("relative_humidity").alias("average_humidity"),
        F.avg("cloud_cover").alias("average_cloud_cover"),
        F.avg("wind_speed_mean").alias("average_wind_speed"),
    )


def city_month_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy("city", "year", "month").agg(
        F.avg("temperature_mean").alias("average_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.avg("relative_humidity").alias("average_humidity"),
        F.avg("cloud_cover").alias("average_cloud_cover"),
    )


def city_year_temperature(silver: DataFrame) -> DataFrame:
    return silver.groupBy("city", "year").agg(F.round(F.avg("temperature_mean"), 2).alias("avg_temperature"))


def build_gold(spark: SparkSession, silver_path: str, out: str) -> DataFrame:
    """Read silver from storage and overwrite both gold tables (unpartitioned).

    Returns (table_name, row_count) for each written table; a failed write
    raises instead of reporting success.
    """
    silver = spark.read.parquet(silver_path)
    rows = []
    for name, fn in (("city_year_summary", city_year_summary), ("city_month_summary", city_month_summary)):
        seen = Observation(name)
        fn(silver).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, seen.get["rows"]))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# The map feed's documented fill value for a missing measurement.
def fill_value_counts(silver: DataFrame, fill: float = FILL_VALUE) -> DataFrame:
    """Per city, year and measure, how many silver values equal the fill value.

    The measures are unpivoted in one projection (no shuffle) and only the
    matching cells are grouped.
    """
    measures = [c for c, t in silver.dtypes if t == "double"]
    cells = silver.select(
        "city", "year",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])).alias("_c"),
    ).select("city", "year", "_c.*")
    return cells.where(F.col("value") == fill).groupBy("city", "year", "measure").agg(
        F.count(F.lit(1)).alias("fill_count")
    )


# --------------------------------------------------------------------------- back-fill and place cache


def earliest_places(places: DataFrame) -> DataFrame:
    """Per exact name, its earliest cached row (ties: smaller latitude, then longitude)."""
    order = F.struct("cached_at", "latitude", "longitude")
    return (
        places.groupBy("name")
        .agg(F.min_by(F.struct("latitude", "longitude", "elevation", "cached_at"), order).alias("_p"))
        .select("name", "_p.*")
    )


def landed_cells(array_feed: DataFrame, map_feed: DataFrame) -> DataFrame:
    """(city, year, feed) whose latest landing holds the feed's required key."""
    parts = []
    for name, feed in ((ARRAY_FEED, array_feed), (MAP_FEED, map_feed)):
        p = parsed_landings(feed, name).where("valid")
        parts.append(p.select("city", "year", F.lit(name).alias("feed")))
    return parts[0].unionByName(parts[1]).distinct()


def backfill_manifest(
    places: DataFrame, array_feed: DataFrame, map_feed: DataFrame, start_year: int = 2016, end_year: int = 2024
) -> DataFrame:
    """Every city x year x feed not yet landed, with what a request for it needs."""
    cities = earliest_places(places).select(F.col("name").alias("city"), "latitude", "longitude")
    feeds = F.array(F.lit(ARRAY_FEED), F.lit(MAP_FEED))
    grid = cities.select(
        "city", "latitude", "longitude",
        F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"),
    ).select("*", F.explode(feeds).alias("feed"))
    pending = grid.join(landed_cells(array_feed, map_feed), ["city", "year", "feed"], "left_anti")
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    is_array = F.col("feed") == ARRAY_FEED

    def fmt(d: Column) -> Column:
        return F.when(is_array, F.date_format(d, DATE_FORMAT[ARRAY_FEED])).otherwise(F.date_format(d, DATE_FORMAT[MAP_FEED]))

    return pending.select(
        "city", F.col("year").cast("int"), "feed", "latitude", "longitude",
        fmt(first).alias("start_date"), fmt(last).alias("end_date"),
        F.when(is_array, F.lit(REQUEST_MEASURES[ARRAY_FEED])).otherwise(F.lit(REQUEST_MEASURES[MAP_FEED])).alias("measures"),
    )


def new_places(cache: DataFrame, array_feed: DataFrame) -> DataFrame:
    """Cities of landed payloads whose names the cache lacks, each as its earliest landing gives it."""
    p = parsed_landings(array_feed, ARRAY_FEED)
    lat, lon = json_number(F.col("doc"), "$.latitude"), json_number(F.col("doc"), "$.longitude")
    seen = p.where(F.col("is_object") & lat.isNotNull() & lon.isNotNull()).select(
        F.col("city").alias("name"), "landed_at",
        lat.alias("latitude"), lon.alias("longitude"), json_number(F.col("doc"), "$.elevation").alias("elevation"),
    )
    incoming = (
        seen.groupBy("name")
        .agg(F.min_by(F.struct("latitude", "longitude", "elevation", "landed_at"), F.struct("landed_at", "latitude", "longitude")).alias("_p"))
        .select("name", "_p.latitude", "_p.longitude", "_p.elevation", F.col("_p.landed_at").alias("cached_at"))
    )
    return incoming.join(cache.select("name"), "name", "left_anti")


def extend_place_cache(spark: SparkSession, cache_path: str, array_feed: DataFrame) -> DataFrame:
    """Append the new cities of landed payloads to the cache table at ``cache_path``; return the table.

    Rows already in the table are never changed.
    """
    new_places(spark.read.parquet(cache_path), array_feed).write.mode("append").parquet(cache_path)
    return spark.read.parquet(cache_path)


# --------------------------------------------------------------------------- jobs over a table folder


def _feeds(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, ARRAY_FEED), read_table(spark, base, MAP_FEED)


def normalized_feeds(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Both feeds under ``base`` with one row per city and day, parsed once and stored."""
    a, m = _feeds(spark, base)
    return (
        stored_once(spark, base, "array_days", [ARRAY_FEED], lambda path: normalize_array_feed(a).write.parquet(path)),
        stored_once(spark, base, "map_days", [MAP_FEED], lambda path: normalize_map_feed(m).write.parquet(path)),
    )


def silver_from(spark: SparkSession, base: str) -> DataFrame:
    """The silver table for the feeds under ``base``, written once and read by every summary."""
    return stored_once(spark, base, "silver", [ARRAY_FEED, MAP_FEED], lambda path: publish_silver(*_feeds(spark, base), path)).select(*SILVER_COLUMNS)


def run_invalid_payloads(spark, base):
    return invalid_payloads(*_feeds(spark, base))


def run_normalize_array_feed(spark, base):
    return normalize_array_feed(read_table(spark, base, ARRAY_FEED))


def run_normalize_map_feed(spark, base):
    return normalize_map_feed(read_table(spark, base, MAP_FEED))


def run_build_silver(spark, base):
    """Write silver (partitioned by year) to a work folder and return it."""
    from tessera.session import work_path

    silver, _, _ = publish_silver(*_feeds(spark, base), work_path(spark, "silver"))
    return silver


def run_feed_overlap_counts(spark, base):
    a, m = _feeds(spark, base)
    return feed_overlap_counts(normalize_array_feed(a), normalize_map_feed(m))


def run_city_year_summary(spark, base):
    return city_year_summary(silver_from(spark, base))


def run_city_month_summary(spark, base):
    return city_month_summary(silver_from(spark, base))


def run_city_year_temperature(spark, base):
    return city_year_temperature(silver_from(spark, base))


def run_build_gold(spark, base):
    """Write silver, then read it back and overwrite both gold tables."""
    from tessera.session import work_path

    silver_path = work_path(spark, "silver")
    publish_silver(*_feeds(spark, base), silver_path)
    return build_gold(spark, silver_path, work_path(spark, "gold"))


def run_backfill_manifest(spark, base):
    return backfill_manifest(read_table(spark, base, "places"), *_feeds(spark, base))


def run_extend_place_cache(spark, base):
    """Store the cached places, one row per name, then append the cities that the payloads add."""
    from tessera.session import work_path

    path = work_path(spark, "places")
    cached = earliest_places(read_table(spark, base, "places"))
    cached.select("name", "latitude", "longitude", "elevation", "cached_at").write.parquet(path)
    return extend_place_cache(spark, path, read_table(spark, base, ARRAY_FEED))


def run_missing_city_years(spark, base):
    """City-years present in one feed only, with the feed that lacks them."""
    a, m = _feeds(spark, base)
    return missing_city_years(normalize_array_feed(a), normalize_map_feed(m))


def run_fill_value_counts(spark, base):
    return fill_value_counts(silver_from(spark, base))


def run_feed_agreement(spark, base):
    """How closely the two feeds agree, per city and measure."""
    return feed_agreement(*normalized_feeds(spark, base))
