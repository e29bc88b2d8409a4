"""Region sales kept current while order lines keep arriving.

The stream of raw order lines is deduplicated with streaming state (a line that
repeats an earlier one in everything but ``row_id`` is dropped whenever it
arrives) and aggregated per region in the state store. Offsets and state live
in the checkpoint folder, so a restarted query neither loses nor recounts
lines. Each trigger rewrites the small totals table (one row per region),
which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.retail import KEY_COLUMNS
from tessera.sources.tables import ORDER_LINES_SCHEMA


def read_order_line_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Order lines landing as Parquet files in ``landing``, taken in arrival order."""
    return spark.readStream.schema(ORDER_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def region_totals_stream(lines: DataFrame) -> DataFrame:
    """Streaming region totals of distinct lines; sales rounded to cents per line."""
    distinct = lines.dropDuplicates(KEY_COLUMNS)
    return distinct.groupBy("region").agg(
        F.sum(F.col("sales").cast("decimal(18,2)")).cast("decimal(38,2)").alias("total_sales")
    )


def start_sales_by_region(
    lines: DataFrame, totals_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query; every trigger overwrites ``totals_path`` with all regions."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    writer = (
        region_totals_stream(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
