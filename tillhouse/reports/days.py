"""Date dimension reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.warehouse import Source, Warehouse


def calendar_preview(spark: SparkSession, source: Source, n: int = 25) -> DataFrame:
    """Return the `n` earliest rows of the date dimension with all columns, to spot-check a load."""
    return Warehouse(spark, source).dates.orderBy("full_date", "date_key").limit(n)


def first_calendar_days(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the `n` earliest dates in the date dimension, with month name and year."""
    return calendar_preview(spark, source, n).select(
        "date_key", "full_date", "month_name", "year"
    )
