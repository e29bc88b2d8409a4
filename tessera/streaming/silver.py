"""The silver daily weather table, maintained as payloads land.

Both payload tables are read as streams and united with a ``feed`` column.
Each micro-batch:

1. appends its landings to a bronze log (``<out>/bronze/batch_id=<n>``);
2. quarantines its invalid payloads (``<out>/quarantine/batch_id=<n>``);
3. rebuilds silver for the cities it touched, from the latest landing of every
   path of those cities in the bronze log, and replaces just their partitions
   (dynamic partition overwrite). Both feeds' rows of a day belong to one city,
   while their dates may lie outside the year that a path names.

A later landing of a path therefore replaces everything that path contributed
before. Every step is a pure function of the bronze log, so a replayed batch
gives the same silver; the checkpoint keeps the source offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import path_segment
from tessera.plans.weather import (
    ARRAY_FEED,
    MAP_FEED,
    SILVER_COLUMNS,
    build_silver,
    invalid_payloads,
    normalize_array_feed,
    normalize_map_feed,
)

LANDING_SCHEMA = "path string, landed_at timestamp_ntz, payload string"


def read_payload_streams(spark: SparkSession, array_landing: str, map_landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Both feeds' landings as one stream of (feed, path, landed_at, payload)."""

    def one(path: str, name: str) -> DataFrame:
        s = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
        return s.select(F.lit(name).alias("feed"), "path", "landed_at", "payload")

    return one(array_landing, ARRAY_FEED).unionByName(one(map_landing, MAP_FEED))


def _city_folder() -> Column:
    """The partition of a path's city; never null, so that every path has one."""
    return F.concat(F.lit("city-"), F.coalesce(path_segment(F.col("path"), 3), F.lit("")))


def rebuild_cities(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Silver rows of the given cities (``city_folder``), from every landing in ``log``, and one empty row per city.

    The empty row replaces what a city had when all of its rows are withdrawn.
    """
    own = log.join(cities, "city_folder", "left_semi")
    feeds = [own.where(F.col("feed") == name).select("path", "landed_at", "payload") for name in (ARRAY_FEED, MAP_FEED)]
    rows = build_silver(normalize_array_feed(feeds[0]), normalize_map_feed(feeds[1]))
    rows = rows.withColumns({"city_folder": F.concat(F.lit("city-"), F.coalesce("city", F.lit(""))), "is_row": F.lit(True)})
    return rows.unionByName(cities.withColumn("is_row", F.lit(False)), allowMissingColumns=True)


def start_silver(landings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = f"{out}/bronze/batch_id={batch_id}"
        batch.withColumn("city_folder", _city_folder()).write.mode("overwrite").partitionBy("city_folder").parquet(own)
        mine = spark.read.parquet(own)
        invalid_payloads(
            mine.where(F.col("feed") == ARRAY_FEED).select("path", "landed_at", "payload"),
            mine.where(F.col("feed") == MAP_FEED).select("path", "landed_at", "payload"),
        ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        rows = rebuild_cities(spark.read.parquet(f"{out}/bronze"), mine.select("city_folder").distinct())
        (
            rows.repartition("city_folder")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("city_folder")
            .parquet(f"{out}/silver")
        )

    writer = landings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_silver(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/silver").where("is_row").select(*SILVER_COLUMNS)
