"""Long-term climate per city, and correction of a saved daily weather table with its summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import delete_where, update_where
from tessera.plans.weather import FILL_VALUE, city_month_summary, city_year_summary, silver_from
from tessera.session import work_path
from tessera.sources.sinks import replace_table, save_table

#: Names under which the daily table and its summaries are saved by default.
TABLES = {"days": "daily_weather", "years": "daily_weather_years", "months": "daily_weather_months"}


def city_climate_trends(silver: DataFrame, fill: float = FILL_VALUE) -> DataFrame:
    """Per city and calendar month: the normal temperature, its change per decade, and the warmest and coldest year.

    Days are first averaged per year, so every year counts the same however many
    days it has. Nulls and the fill value are no temperatures. The trend is that of
    the least-squares line through the yearly values, null for a single year. Of
    equally warm or cold years the earliest is named.
    """
    values = silver.groupBy("city", "year", "month").agg(F.avg(F.nullif("temperature_mean", F.lit(fill))).alias("value")).where("value is not null")
    return values.groupBy("city", "month").agg(
        F.count("*").alias("years"), F.avg("value").alias("normal_temperature"),
        (10 * F.regr_slope("value", F.col("year").cast("double"))).alias("trend_per_decade"),
        F.max_by("year", F.struct("value", -F.col("year"))).alias("warmest_year"),
        F.min_by("year", F.struct("value", "year")).alias("coldest_year"),
    )


def without_fill_values(days: DataFrame, fill: float = FILL_VALUE) -> DataFrame:
    """Daily rows with fill values set to null in every double column, less the days on which all of these are null."""
    measures = [name for name, kind in days.dtypes if kind == "double"]
    updated = reduce(lambda table, m: update_where(table, F.col(m) == fill, {m: F.lit(None)}), measures, days)
    return delete_where(updated, F.coalesce(*measures).isNull())


def mend_weather_tables(spark: SparkSession, folder: str, tables: dict[str, str] | None = None) -> DataFrame:
    """Correct the saved daily table and write its yearly and monthly summaries anew; return the daily table.

    The corrected rows are written to ``folder`` beside the old ones, and the table
    moves there once they are complete. So a job that fails leaves the table as it
    was, and one that is run again changes nothing. ``folder`` must be new each time.
    """
    names = tables or TABLES
    days = replace_table(without_fill_values(spark.table(names["days"])), names["days"], f"{folder}/days")
    save_table(city_year_summary(days), names["years"], path=f"{folder}/years")
    save_table(city_month_summary(days), names["months"], path=f"{folder}/months")
    return days


# --------------------------------------------------------------------------- jobs over a table folder


def run_city_climate_trends(spark: SparkSession, base: str) -> DataFrame:
    return city_climate_trends(silver_from(spark, base))


def run_mend_weather_tables(spark: SparkSession, base: str) -> DataFrame:
    """Save the merged feeds in ``base`` as a daily table of its own, then correct that table."""
    folder = work_path(spark, "daily-weather")
    save_table(silver_from(spark, base), TABLES["days"], path=f"{folder}/landed")
    return mend_weather_tables(spark, f"{folder}/mended")
