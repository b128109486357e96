"""A demo warehouse of synthetic data, built in full or table by table, for experiments and load tests.

Each table gets `rows` rows. If omitted, the row count matches the source table of the same name, giving a
realistically sized table with no real data. Without a source, it defaults to 100.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse import model
from tillhouse.plans.rebuild import populate_warehouse
from tillhouse.plans.suite import run_analysis_suite
from tillhouse.quality.constraints import count_table_rows
from tillhouse.reports.promotions import active_promotions
from tillhouse.reports.views import SALES_VIEW
from tillhouse.session import run_concurrently
from tillhouse.sources import synthetic
from tillhouse.sources.catalog import read_catalog_tables
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import resolve_output_folder, store_table
from tillhouse.sources.warehouse import Source, Warehouse, scan_table

DEFAULT_ROWS = 100

# All demo promotions end by March 2024, so reports use an as-of date on which some are active.
DEMO_DAY = date(2024, 1, 15)


def build_demo_warehouse(
    spark: SparkSession,
    source: Source | None = None,
    output_dir: Folder | None = None,
    rows: int | None = None,
    namespace: str = "retail_demo",
    seed: int = synthetic.SEED,
    partition_facts: bool = False,
) -> DataFrame:
    """Build all tables and views of `namespace` from synthetic data, and return sales by day, channel and category."""
    folder = resolve_output_folder(spark, output_dir, apart_from=source)
    size = dict(
        zip(
            model.STAR_TABLES,
            run_concurrently(
                spark,
                lambda table: _resolve_row_count(spark, source, table, rows),
                model.STAR_TABLES,
            ),
        )
    )
    demo_wh = Warehouse(spark, folder)
    generators = {
        model.DIM_DATE: lambda n: synthetic.calendar(spark, n),
        model.DIM_CUSTOMER: lambda n: synthetic.customers(spark, n, seed),
        model.DIM_PRODUCT: lambda n: synthetic.products(spark, n, seed),
        model.DIM_STORE: lambda n: synthetic.stores(spark, n),
        model.DIM_PROMOTION: lambda n: synthetic.promotions(spark, n),
        model.FACT_SALES: lambda n: synthetic.sales(demo_wh, n, seed),
        model.FACT_WEB_TRAFFIC: lambda n: synthetic.web_traffic(demo_wh, n, seed),
    }
    populate_warehouse(
        spark,
        namespace,
        folder,
        lambda table: generators[table](size[table]),
        partition_facts,
    )
    _check_row_counts(spark, namespace, size)
    return (
        spark.table(f"{namespace}.{SALES_VIEW}")
        .groupBy("full_date", "channel", "category")
        .agg(count("*").alias("sale_count"), F.sum("revenue").alias("sales"))
    )


def build_dim_date(
    spark: SparkSession,
    source: Source | None = None,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write a date dimension of consecutive days starting on 2024-01-01."""
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.DIM_DATE,
        lambda n: synthetic.calendar(spark, n),
    )


def build_dim_customer(
    spark: SparkSession,
    source: Source | None = None,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write a synthetic customer dimension."""
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.DIM_CUSTOMER,
        lambda n: synthetic.customers(spark, n),
    )


def build_dim_product(
    spark: SparkSession,
    source: Source | None = None,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write a synthetic product dimension."""
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.DIM_PRODUCT,
        lambda n: synthetic.products(spark, n),
    )


def build_dim_store(
    spark: SparkSession,
    source: Source | None = None,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write a synthetic store dimension."""
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.DIM_STORE,
        lambda n: synthetic.stores(spark, n),
    )


def build_dim_promotion(
    spark: SparkSession,
    source: Source | None = None,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write a synthetic promotion dimension, with discounts and date ranges."""
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.DIM_PROMOTION,
        lambda n: synthetic.promotions(spark, n),
    )


def build_fact_sales(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write synthetic sales, assigning rows from the source's five dimensions round-robin."""
    wh = Warehouse(spark, source)
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.FACT_SALES,
        lambda n: synthetic.sales(wh, n),
    )


def build_fact_web_traffic(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Write synthetic web traffic, assigning the source's dates, stores and products round-robin."""
    wh = Warehouse(spark, source)
    return _generate_and_store_table(
        spark,
        source,
        output_dir,
        rows,
        model.FACT_WEB_TRAFFIC,
        lambda n: synthetic.web_traffic(wh, n),
    )


def active_promotions_on_demo_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the promotions active on 2024-01-15."""
    return active_promotions(spark, source, as_of=DEMO_DAY)


def run_analysis_suite_on_demo_day(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Publish the thirty standard analyses as of 2024-01-15."""
    return run_analysis_suite(spark, source, output_dir, as_of=DEMO_DAY)


def _generate_and_store_table(
    spark: SparkSession,
    source: Source | None,
    output_dir: Folder | None,
    rows: int | None,
    table: model.Table,
    generate: Callable[[int], DataFrame],
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, apart_from=source)
    return store_table(
        generate(_resolve_row_count(spark, source, table, rows)), folder, table.name
    )


def _resolve_row_count(
    spark: SparkSession, source: Source | None, table: model.Table, rows: int | None
) -> int:
    if rows is not None:
        return rows
    return DEFAULT_ROWS if source is None else scan_table(spark, source, table).count()


def _check_row_counts(
    spark: SparkSession, namespace: str, size: dict[model.Table, int]
) -> None:
    expected = {
        table.name.upper(): (
            size[table] if all(size[dimension] for dimension in table.references) else 0
        )
        for table in model.STAR_TABLES
    }
    actual = dict(count_table_rows(read_catalog_tables(spark, namespace)).collect())
    if actual != expected:
        raise RuntimeError(f"{namespace} holds {actual} rows instead of {expected}")
