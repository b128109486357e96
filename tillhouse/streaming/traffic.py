"""Streaming aggregation of web traffic and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.dates import week_start
from tillhouse.functions.measures import (
    GROSS_TOTAL_TYPE,
    gross_amount,
    zero_if_null,
    safe_divide,
)
from tillhouse.model import FACT_SALES, FACT_WEB_TRAFFIC
from tillhouse.operators.star import with_date_and_store
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

WEEKS_SCHEMA = (
    "store_key bigint, week_start date, sessions bigint, page_views bigint, web_orders bigint, sale_count bigint, "
    f"gross_revenue {GROSS_TOTAL_TYPE}, revenue_per_session double"
)


def stream_store_traffic_and_sales(
    spark: SparkSession,
    source: Folder,
    output_dir: Folder | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `store_weekly_totals` with web traffic and sales per store and week (Monday to Sunday).

    The two streams are unioned rather than joined, so neither waits for the other and no rows are buffered. The
    query keeps one state row per store and week, and each micro-batch upserts the rows it updated.
    """
    wh = Warehouse(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    key = ["store_key", "week_start"]
    weekly_table = StoredTable(
        spark, folder, "store_weekly_totals", WEEKS_SCHEMA, key, "year(week_start)"
    )

    traffic = read_stream(spark, source, FACT_WEB_TRAFFIC, trigger).selectExpr(
        "date_key", "store_key", "sessions", "page_views", "orders AS web_orders"
    )
    sales = read_stream(spark, source, FACT_SALES, trigger).select(
        "date_key",
        "store_key",
        lit(1).alias("sale_count"),
        gross_amount().alias("gross_revenue"),
    )
    measures = ("sessions", "page_views", "web_orders", "sale_count", "gross_revenue")
    totals = (
        with_date_and_store(traffic.unionByName(sales, allowMissingColumns=True), wh)
        .groupBy("store_key", week_start("full_date").alias("week_start"))
        .agg(*(zero_if_null(F.sum(measure)).alias(measure) for measure in measures))
        .withColumn("revenue_per_session", safe_divide("gross_revenue", "sessions"))
    )
    return run_stream(
        totals,
        weekly_table,
        lambda updates, _batch_id: weekly_table.upsert(updates),
        trigger,
    )
