"""A scheduled job that appends revenue drop alerts to a table, with at most one alert per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, lit, xxhash64

from tillhouse.functions.measures import NET_TOTAL_TYPE
from tillhouse.operators.drops import find_revenue_drops
from tillhouse.operators.star import (
    aggregate_daily_revenue,
    get_sales_for_dates,
    with_date,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import materialize, resolve_output_folder
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import Source, Warehouse

ALERTS_TABLE = "revenue_drop_alerts"
ALERTS_SCHEMA = f"full_date date, daily_revenue {NET_TOTAL_TYPE}, prev_day_revenue {NET_TOTAL_TYPE}, drop_amount {NET_TOTAL_TYPE}, run_number int"
TOTALS_TABLE = "watched_daily_revenue"
TOTALS_SCHEMA = (
    f"full_date date, state bigint, is_booked boolean, daily_revenue {NET_TOTAL_TYPE}"
)


def append_drop_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    through: date | None = None,
    run_number: int = 1,
) -> DataFrame:
    """Append an alert for each day up to `through` (default: all) whose booked revenue dropped, unless it has one.

    Each scheduled run checks all days, so late-arriving sales still trigger alerts. Daily totals are persisted
    alongside the alerts, and only days whose sales have changed are recomputed. New alerts are tagged with
    `run_number`. Returns the full alerts table.
    """
    folder = resolve_output_folder(spark, output_dir)
    return _append_alerts(
        _refresh_daily_totals(Warehouse(spark, source), folder),
        folder,
        through,
        run_number,
    )


def revenue_drop_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    run_days: Sequence[date | None] = (date(2023, 12, 31), date(2024, 6, 30), None),
) -> DataFrame:
    """Backfill the alerts table with one `append_drop_alerts` run per cutoff date in `run_days`, numbered from 1."""
    folder = resolve_output_folder(spark, output_dir)
    totals = _refresh_daily_totals(Warehouse(spark, source), folder)
    for run_number, through in enumerate(run_days, start=1):
        _append_alerts(totals, folder, through, run_number)
    return _open_alerts_table(spark, folder).read()


def _append_alerts(
    totals: DataFrame, folder: Folder, through: date | None, run_number: int
) -> DataFrame:
    alerts = _open_alerts_table(totals.sparkSession, folder)
    totals_in_range = (
        totals if through is None else totals.filter(col("full_date") <= through)
    )
    new_drops = find_revenue_drops(totals_in_range).join(
        alerts.read(), "full_date", "left_anti"
    )
    alert_columns = {
        "drop_amount": expr("prev_day_revenue - daily_revenue"),
        "run_number": lit(run_number),
    }
    alerts.append_all_or_none(new_drops.withColumns(alert_columns))
    return alerts.read()


def _refresh_daily_totals(wh: Warehouse, folder: Folder) -> DataFrame:
    """Return `daily_revenue` for each day with a booked sale, reusing stored totals whose checksum is unchanged."""
    totals = StoredTable(wh.spark, folder, TOTALS_TABLE, TOTALS_SCHEMA, ["full_date"])
    days = materialize(
        _compute_daily_checksums(wh).join(totals.read(), ["full_date", "state"], "left")
    )
    unchanged = days.filter("is_booked IS NOT NULL")
    stale = days.filter("is_booked IS NULL").select("full_date", "state")
    if stale.isEmpty():
        return unchanged.filter("is_booked")
    recomputed = aggregate_daily_revenue(
        wh, get_sales_for_dates(wh.dates.join(stale, "full_date"), wh)
    ).withColumn("is_booked", lit(True))
    totals.create(
        unchanged.unionByName(stale.join(recomputed, "full_date", "left").fillna(False))
    )
    return totals.read().filter("is_booked")


def _compute_daily_checksums(wh: Warehouse) -> DataFrame:
    """Compute a per-day checksum, `state`, that changes when a sale, store or product is added or removed."""

    def compute_checksum(key: str) -> Column:
        return bit_xor(xxhash64(key))

    dimension_checksums = (
        dimension.agg(compute_checksum(dimension.columns[0])).scalar()
        for dimension in (wh.stores, wh.products)
    )
    sales_checksums = (
        with_date(wh.sales, wh)
        .groupBy("full_date")
        .agg(compute_checksum("sales_id").alias("sales"))
    )
    return sales_checksums.select(
        "full_date", xxhash64("sales", *dimension_checksums).alias("state")
    )


def _open_alerts_table(spark: SparkSession, folder: Folder) -> StoredTable:
    return StoredTable(spark, folder, ALERTS_TABLE, ALERTS_SCHEMA, ["full_date"])
