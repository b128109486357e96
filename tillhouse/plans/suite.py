"""Publishing the thirty standard analyses in one run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from tillhouse.operators.star import (
    aggregate_daily_revenue,
    aggregate_sales_by_customer,
    aggregate_sales_by_product,
)
from tillhouse.reports import (
    customers,
    days,
    products,
    promotions,
    sales,
    stores,
    trends,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder, table_path
from tillhouse.sources.storage import (
    resolve_output_folder,
    store_table,
    count_stored_rows,
)
from tillhouse.sources.warehouse import Source, Warehouse

ANALYSES = (
    customers.customer_revenue_windows,
    customers.customers_above_avg_revenue,
    customers.first_order_per_customer,
    customers.top_customers,
    customers.customers_never_purchased,
    customers.customers_per_segment,
    customers.customer_email_domains,
    customers.customers_by_email,
    products.product_rank_in_category,
    products.top_categories,
    products.products_never_sold,
    products.category_price_summary,
    products.products_above_avg_price,
    products.active_products,
    products.products_by_name,
    sales.sale_diff_from_avg,
    sales.sales_detail,
    sales.revenue_bands,
    sales.sales_kpis,
    trends.daily_running_revenue,
    trends.monthly_revenue_trend,
    trends.revenue_drop_days,
    stores.top_store_product_pair,
    stores.store_sales_summary,
    stores.entity_directory,
    stores.stores_in_regions,
    promotions.best_promo_type_by_avg_revenue,
    promotions.top_promo_type_by_discount,
    promotions.active_promotions,
    days.first_calendar_days,
)

# One analysis for each shared total. They run ahead, since all that find a cache still empty start to compute it.
_FILLING = (
    "top_customers",
    "top_categories",
    "revenue_drop_days",
    "top_promo_type_by_discount",
)


def run_analysis_suite(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Store each standard analysis under its name, replacing an earlier result, and list the rows stored for each.

    `as_of` is the day for which promotions count as active, by default today.
    """
    folder = resolve_output_folder(spark, output_dir)
    wh = Warehouse(spark, source)
    per_customer = aggregate_sales_by_customer(wh)
    per_product = aggregate_sales_by_product(wh)
    reports = {analysis.__name__: analysis for analysis in ANALYSES}
    reports["active_promotions"] = partial(promotions.active_promotions, as_of=as_of)
    reports["customer_revenue_windows"] = partial(
        customers.customer_revenue_windows, per_customer=per_customer
    )
    reports["products_never_sold"] = partial(
        products.products_never_sold, totals=per_product
    )

    def publish(name: str) -> None:
        store_table(reports[name](spark, source), folder, name)

    # Several analyses start from each of these totals. Spark puts the cached result in place of the same subplan, and
    # computes again any part that is lost with an executor.
    common = (
        aggregate_daily_revenue(wh),
        per_product,
        per_customer,
        promotions.aggregate_metrics_by_promo_type(wh),
    )
    shared = [totals.persist() for totals in common]
    try:
        for names in (_FILLING, [name for name in reports if name not in _FILLING]):
            run_concurrently(spark, publish, names)
    finally:
        for totals in shared:
            totals.unpersist()

    row_counts = count_stored_rows(
        spark, [table_path(folder, name) for name in reports]
    )
    listed = (
        struct(
            lit(name).alias("report"), lit(row_count).cast("bigint").alias("row_count")
        )
        for name, row_count in zip(reports, row_counts)
    )
    return spark.tvf.inline(array(*listed))
