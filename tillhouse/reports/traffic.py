"""Web traffic reports and reconciliation against sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    bool_or,
    col,
    count_if,
    lit,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import gross_amount, zero_if_null, safe_divide
from tillhouse.model import ONLINE, TRAFFIC_COUNTERS
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import with_date_and_store, with_product
from tillhouse.sources.warehouse import Source, Warehouse


def traffic_snapshot(spark: SparkSession, source: Source, n: int = 20) -> DataFrame:
    """Return the first `n` traffic rows ordered by date, store name and product name, to spot-check a load."""
    wh = Warehouse(spark, source)
    traffic = with_date_and_store(wh.traffic, wh)
    # The left join to products drops no rows, so it is safe to pre-filter to the dates of the first `n` rows.
    cutoff_date = traffic.orderBy("full_date").limit(n).agg(F.max("full_date")).scalar()
    sort_columns = ("full_date", "store_name", "product_name")
    return (
        with_product(
            traffic.filter(col("full_date") <= cutoff_date),
            wh,
            "product_name",
            fact=wh.traffic,
            how="left",
        )
        .orderBy(*map(asc_nulls_last, sort_columns), "traffic_id")
        .limit(n)
        .select(*sort_columns, *TRAFFIC_COUNTERS)
    )


def traffic_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Return web funnel counts and conversion rates by month, store and category.

    Rows with a null counter are excluded so that all rates are based on the same visits.
    """
    wh = Warehouse(spark, source)
    complete_rows = wh.traffic.dropna(subset=TRAFFIC_COUNTERS)
    rates = {
        "cart_rate": safe_divide("add_to_carts", "sessions"),
        "checkout_rate": safe_divide("checkouts", "add_to_carts"),
        "conversion_rate": safe_divide("orders", "sessions"),
    }
    return (
        with_product(
            with_date_and_store(complete_rows, wh),
            wh,
            "category",
            fact=wh.traffic,
            how="left",
        )
        .groupBy(month_start("full_date").alias("month_start"), "store_key", "category")
        .agg(*(F.sum(counter).alias(counter) for counter in TRAFFIC_COUNTERS))
        .withColumns(rates)
    )


def traffic_sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile traffic with sales by day, online store and product; `status` shows which fact tables have the key.

    The facts are unioned and then aggregated, which takes one shuffle and avoids join fan-out.
    """
    wh = Warehouse(spark, source)
    keys = ("date_key", "store_key", "product_key")
    visits = wh.traffic.filter("product_key IS NOT NULL").select(
        *keys, "sessions", "orders", lit(False).alias("sold")
    )
    sales = wh.sales.select(
        *keys, gross_amount().alias("revenue"), lit(True).alias("sold")
    )
    status = (
        when(bool_and("sold"), "sales_only")
        .when(bool_or("sold"), "both")
        .otherwise("traffic_only")
    )
    online_stores = wh.stores.filter(col("channel") == ONLINE).select("store_key")
    return (
        join_lookup(
            visits.unionByName(sales, allowMissingColumns=True),
            online_stores,
            "store_key",
        )
        .groupBy(*keys)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("orders").alias("web_orders"),
            count_if("sold").alias("sale_count"),
            zero_if_null(F.sum("revenue")).alias("gross_revenue"),
            status.alias("status"),
        )
    )
