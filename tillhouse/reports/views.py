"""Denormalized sales and traffic views that SQL users can query without joining the star schema."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import net_amount
from tillhouse.model import (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    FACT_WEB_TRAFFIC,
    TRAFFIC_COUNTERS,
    Table,
)
from tillhouse.operators.sizes import estimate_stored_bytes
from tillhouse.operators.slicing import hot_keys, plan_slices
from tillhouse.operators.star import get_booked_sales, with_date_and_store, with_product
from tillhouse.sources.catalog import count_catalog_rows
from tillhouse.sources.warehouse import Source, Warehouse

CATALOG_VIEWS = SALES_VIEW, TRAFFIC_VIEW = ("v_sales_enriched", "v_traffic_enriched")


def sales_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Return booked sales with date, store, product and net revenue; register the temp view `v_sales_enriched`."""
    dim_columns = ("full_date", "store_name", "channel", "product_name", "category")
    sales = get_booked_sales(Warehouse(spark, source), "product_name", "category")
    view = sales.select(
        "sales_id",
        *dim_columns,
        "qty",
        "unit_price",
        "discount_pct",
        net_amount().alias("revenue"),
    )
    view.createOrReplaceTempView(SALES_VIEW)
    return view


def traffic_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Web counters with their day, store and, if known, product; also the view `v_traffic_enriched`."""
    wh = Warehouse(spark, source)
    traffic = with_product(
        with_date_and_store(wh.traffic, wh),
        wh,
        "product_name",
        fact=wh.traffic,
        how="left",
    )
    view = traffic.select(
        "traffic_id", "full_date", "store_name", "product_name", *TRAFFIC_COUNTERS
    )
    view.createOrReplaceTempView(TRAFFIC_VIEW)
    return view


def create_views(spark: SparkSession, namespace: str) -> None:
    """Create or replace both views in `namespace`, over the tables stored there.

    Persistent views can only be defined in SQL. They return the same rows as `sales_enriched` and `traffic_enriched`.
    """

    def build_from_clause(fact: Table, product_join: str) -> str:
        joins = zip(("JOIN", "JOIN", product_join), (DIM_DATE, DIM_STORE, DIM_PRODUCT))
        clauses = (
            f"{join} {_build_join_clause(spark, namespace, fact, dimension)}"
            for join, dimension in joins
        )
        return f"{namespace}.{fact.name} AS fact {' '.join(clauses)}"

    spark.sql(f"""CREATE OR REPLACE VIEW {namespace}.{SALES_VIEW} AS
        SELECT sales_id, full_date, store_name, channel, product_name, category, qty, fact.unit_price, discount_pct,
               round(qty * fact.unit_price * (1 - discount_pct), 2) AS revenue
        FROM {build_from_clause(FACT_SALES, "JOIN")}""")
    spark.sql(f"""CREATE OR REPLACE VIEW {namespace}.{TRAFFIC_VIEW} AS
        SELECT traffic_id, full_date, store_name, product_name, sessions, page_views, add_to_carts, checkouts, orders
        FROM {build_from_clause(FACT_WEB_TRAFFIC, "LEFT JOIN")}""")


def _build_join_clause(
    spark: SparkSession, namespace: str, fact: Table, dimension: Table
) -> str:
    """Build a dimension's join clause, salting the current hot keys if the dimension is too large to broadcast.

    Salting does not affect the result, so the view stays correct if the key distribution changes.
    """
    name, key = dimension.name, dimension.key
    condition = f"{name}.{key} = fact.{key}"
    broadcast_limit = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    skewed_keys = {}
    if estimate_stored_bytes(spark.table(f"{namespace}.{name}")) > broadcast_limit:
        fact_table = f"{namespace}.{fact.name}"
        skewed_keys = hot_keys(
            plan_slices(
                spark.table(fact_table), row_count=count_catalog_rows(spark, fact_table)
            ).sample,
            [key],
        )
    if not skewed_keys:
        return f"{namespace}.{name} ON {condition}"

    keys_by_salt_count = defaultdict(list)
    for hashed_key, slice_count in skewed_keys.items():
        keys_by_salt_count[2 ** slice_count.bit_length()].append(f"{hashed_key}L")

    def build_salt_count_sql(column: str) -> str:
        cases = (
            f"WHEN xxhash64({column}) IN ({', '.join(keys)}) THEN {count}"
            for count, keys in keys_by_salt_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    return (
        f"(SELECT *, explode(sequence(0, {build_salt_count_sql(key)} - 1)) AS salt FROM {namespace}.{name}) AS {name} "
        f"ON {condition} AND {name}.salt = pmod(xxhash64({fact.key}), {build_salt_count_sql(f'fact.{key}')})"
    )
