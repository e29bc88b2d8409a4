"""Catalogue pages parsed as they land, restartable after a stop.

Landed page rows ``(path, landed_at, content)`` are read as a stream. Each
micro-batch is parsed with the batch catalogue rules
(:func:`tessera.plans.catalog.clean_catalog`), stamped with the batch's
ingestion time and written to ``<out>/catalog/batch_id=<n>``; bad files go to
``<out>/rejected/batch_id=<n>``. Writing by batch id makes a replayed batch
replace its own output instead of appending twice, and the checkpoint keeps
the source offsets, so every page is taken exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.catalog import CATALOG_COLUMNS, clean_catalog, rejected_pages

PAGE_SCHEMA = "path string, landed_at timestamp_ntz, content string"


def read_page_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Page rows landing as Parquet files in ``landing``, in arrival order."""
    return spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def start_book_catalog(pages: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        when = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        clean_catalog(batch, when).write.mode("overwrite").parquet(f"{out}/catalog/batch_id={batch_id}")
        rejected_pages(batch).write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")

    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_catalog(spark: SparkSession, out: str) -> DataFrame:
    """Every catalogue row appended so far."""
    return spark.read.parquet(f"{out}/catalog").select(*CATALOG_COLUMNS)
