"""An incrementally refreshed summary table of booked sales by day, channel and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.measures import NET_TOTAL_TYPE, net_amount
from tillhouse.operators.star import get_booked_sales, get_sales_for_dates, with_date
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.sources.stored_table import StoredTable, by_month
from tillhouse.sources.warehouse import Source, Warehouse

SUMMARY_TABLE = "daily_sales_summary"
SUMMARY_KEY = ("full_date", "channel", "category")
SUMMARY_SCHEMA = (
    "full_date date, channel string, category string, sale_count bigint, quantity decimal(20,2), "
    f"net_revenue {NET_TOTAL_TYPE}, unique_customers bigint, through_id bigint"
)


def refresh_daily_sales_summary(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    batches: int = 2,
) -> DataFrame:
    """Update `daily_sales_summary` with the sales loaded since its last refresh, and return it.

    New sales are processed in `batches` ranges of `sales_id`, so an interruption loses at most one batch. Stored rows
    record the id they were computed through, which is the high-water mark for the next refresh.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    summary = StoredTable(
        spark, folder, SUMMARY_TABLE, SUMMARY_SCHEMA, SUMMARY_KEY, by_month("full_date")
    )
    [high_water_mark] = summary.read().agg(F.max("through_id")).first()
    new_sales = (
        wh.sales
        if high_water_mark is None
        else wh.sales.filter(col("sales_id") > high_water_mark)
    )
    first_id, last_id = new_sales.agg(F.min("sales_id"), F.max("sales_id")).first()
    if first_id is not None:
        batch_size = (last_id - first_id) // batches + 1
        for from_id in range(first_id, last_id + 1, batch_size):
            summary.upsert(
                _summarize_affected_days(
                    wh, from_id, min(from_id + batch_size - 1, last_id)
                ),
                on=["full_date"],
            )
    return summary.read().drop("through_id")


def _summarize_affected_days(wh: Warehouse, from_id: int, through_id: int) -> DataFrame:
    """Recompute the summary for the days present in the batch, using all sales up to `through_id`.

    Distinct customer counts are not additive, so each affected day is fully recomputed and replaced.
    """
    batch = wh.sales.filter(col("sales_id").between(from_id, through_id))
    affected_days = wh.dates.join(
        with_date(batch, wh).select("full_date").distinct(), "full_date"
    )
    sales = get_sales_for_dates(affected_days, wh).filter(col("sales_id") <= through_id)
    return (
        get_booked_sales(wh, "category", sales=sales)
        .groupBy(*SUMMARY_KEY)
        .agg(
            count("*").alias("sale_count"),
            F.sum("qty").alias("quantity"),
            F.sum(net_amount()).alias("net_revenue"),
            count_distinct("customer_key").alias("unique_customers"),
            lit(through_id).alias("through_id"),
        )
    )
