"""Synthetic data for a demo warehouse of any size. The row index `n` is zero-based, and the identity key is `n + 1`."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    lit,
    month,
    quarter,
    when,
    year,
)

from tillhouse import model
from tillhouse.functions.dates import date_key
from tillhouse.functions.draws import round_robin, random_int
from tillhouse.functions.text import format_business_id
from tillhouse.operators.round_robin import round_robin_assign
from tillhouse.sources.warehouse import Warehouse

FIRST_DAY = date(2024, 1, 1)
SEED = 42

# Sample products, locations and promotions, assigned to rows round-robin.
PRODUCT_NAMES = (
    "LED Strip Light",
    "Picture Frame Set",
    "Toaster Oven",
    "Blender",
    "Smart Lamp",
)
SUBCATEGORIES = ("Lighting", "Decor", "Appliances", "Appliances", "Lighting")
CATEGORIES = ("Accessories", "Kitchen", "Home")
REGIONS = ("Canada", "Prairies", "Ontario", "BC", "Alberta")
CITIES = ("Calgary", "Edmonton", "Toronto", "Vancouver", "Winnipeg", "Ottawa")
PROMO_DISCOUNTS = {
    "Loyalty": "0.03",
    "Discount": "0.10",
    "Bundle": "0.15",
    "BOGO": "0.50",
    "None": "0.00",
}
PROMO_END_OFFSET_DAYS = {
    "Loyalty": 10,
    "Discount": 10,
    "Bundle": 10,
    "BOGO": 2,
    "None": 10,
}
PROMO_START_DAYS = 60

# Inclusive bounds for the random values.
SIGNUP_DAYS_BEFORE = (1, 180)
PRICE_RANGE = (15, 250)
QUANTITY_RANGE = (1, 5)
COUNTER_RANGES = {
    "sessions": (200, 5000),
    "page_views": (500, 12000),
    "add_to_carts": (10, 400),
    "checkouts": (5, 200),
    "orders": (1, 150),
}

_ROWS_PER_TASK = 10_000_000
_MIN_ROWS_PER_TASK = 50_000


def generate_rows(spark: SparkSession, rows: int) -> DataFrame:
    """Generate `n` from 0 to `rows - 1`, partitioned to balance cluster utilization and output file size."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return spark.range(
        0, rows, numPartitions=max(1, parallelism, rows // _ROWS_PER_TASK)
    ).toDF("n")


def calendar(spark: SparkSession, rows: int, first_day: date = FIRST_DAY) -> DataFrame:
    """Generate the date dimension with consecutive days starting at `first_day`."""
    dates_df = generate_rows(spark, rows).withColumn(
        "full_date", date_add(lit(first_day), col("n").cast("int"))
    )
    return _conform_to_schema(
        dates_df,
        model.DIM_DATE,
        date_key=date_key("full_date"),
        year=year("full_date"),
        month=month("full_date"),
        day=dayofmonth("full_date"),
        month_name=date_format("full_date", "MMMM"),
        quarter=quarter("full_date"),
    )


def customers(
    spark: SparkSession, rows: int, seed: int = SEED, first_day: date = FIRST_DAY
) -> DataFrame:
    """Generate customers with round-robin segments and signup dates in the 180 days before `first_day`."""
    n = col("n")
    return _conform_to_schema(
        generate_rows(spark, rows),
        model.DIM_CUSTOMER,
        customer_id=format_business_id("C", n + 1000, width=4),
        first_name=_numbered_label("First_"),
        last_name=_numbered_label("Last_"),
        email=_numbered_label("user", "@example.com"),
        segment=round_robin(n, model.SEGMENTS),
        signup_date=date_sub(
            lit(first_day),
            random_int(n, SIGNUP_DAYS_BEFORE, seed, "signup_date").cast("int"),
        ),
    )


def products(spark: SparkSession, rows: int, seed: int = SEED) -> DataFrame:
    """Generate products with random integer prices. Eight out of every ten are active."""
    n = col("n")
    return _conform_to_schema(
        generate_rows(spark, rows),
        model.DIM_PRODUCT,
        product_id=format_business_id("P", n + 200, width=3),
        product_name=concat(round_robin(n, PRODUCT_NAMES), _numbered_label(" ")),
        category=round_robin(n, CATEGORIES),
        subcategory=round_robin(n, SUBCATEGORIES),
        unit_price=random_int(n, PRICE_RANGE, seed, "unit_price"),
        active=n % 10 < 8,
    )


def stores(spark: SparkSession, rows: int) -> DataFrame:
    """Generate stores with round-robin regions and cities. Every fifth store is online."""
    n = col("n")
    is_online = n % 5 == 0
    return _conform_to_schema(
        generate_rows(spark, rows),
        model.DIM_STORE,
        store_id=format_business_id("S", n + 1, width=3),
        store_name=when(is_online, _numbered_label("Online CA ")).otherwise(
            _numbered_label("Store ")
        ),
        region=round_robin(n, REGIONS),
        city=round_robin(n, CITIES),
        channel=when(is_online, model.ONLINE).otherwise(model.RETAIL),
    )


def promotions(
    spark: SparkSession, rows: int, first_day: date = FIRST_DAY
) -> DataFrame:
    """Generate promotions with round-robin types and start dates cycling through consecutive days from `first_day`."""
    n = col("n")
    start_date = date_add(lit(first_day), (n % PROMO_START_DAYS).cast("int"))
    return _conform_to_schema(
        generate_rows(spark, rows),
        model.DIM_PROMOTION,
        promo_id=format_business_id("PR", n + 10, width=3),
        promo_type=round_robin(n, model.PROMO_TYPES),
        discount_pct=round_robin(
            n, [PROMO_DISCOUNTS[promo_type] for promo_type in model.PROMO_TYPES]
        ),
        start_date=start_date,
        end_date=date_add(
            start_date,
            round_robin(
                n,
                [PROMO_END_OFFSET_DAYS[promo_type] for promo_type in model.PROMO_TYPES],
            ),
        ),
    )


def sales(warehouse: Warehouse, rows: int, seed: int = SEED) -> DataFrame:
    """Generate single-line orders with round-robin dimension keys, using the product price and promotion discount.

    A sale requires a price, so products with a null price are excluded.
    """
    n = col("n")
    dimensions = (
        warehouse.dates.select("date_key"),
        warehouse.customers.select("customer_key"),
        warehouse.products.select("product_key", "unit_price").filter(
            "unit_price IS NOT NULL"
        ),
        warehouse.stores.select("store_key"),
        warehouse.promotions.select("promo_key", "discount_pct"),
    )
    return _conform_to_schema(
        round_robin_assign(generate_rows(warehouse.spark, rows), "n", *dimensions),
        model.FACT_SALES,
        order_id=format_business_id("O-", n + 1000, width=5),
        qty=random_int(n, QUANTITY_RANGE, seed, "qty"),
    )


def web_traffic(warehouse: Warehouse, rows: int, seed: int = SEED) -> DataFrame:
    """Generate web traffic with round-robin dates, stores and products. Counters are independent, not a funnel."""
    dimensions = (
        warehouse.dates.select("date_key"),
        warehouse.stores.select("store_key"),
        warehouse.products.select("product_key"),
    )
    return _conform_to_schema(
        round_robin_assign(generate_rows(warehouse.spark, rows), "n", *dimensions),
        model.FACT_WEB_TRAFFIC,
        **{
            counter: random_int(col("n"), bounds, seed, counter)
            for counter, bounds in COUNTER_RANGES.items()
        },
    )


def _numbered_label(prefix: str, suffix: str = "") -> Column:
    return concat(lit(prefix), col("n").cast("string"), lit(suffix))


def _conform_to_schema(
    rows: DataFrame, table: model.Table, **columns: Column
) -> DataFrame:
    return rows.withColumns({table.key: col("n") + 1, **columns}).selectExpr(
        *table.casts
    )
