"""Business rule tests for warehouse data. Null values pass every test."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse import model
from tillhouse.operators.groups import with_group_totals
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import resolve_output_folder, store_table
from tillhouse.sources.warehouse import Source, scan_table

FAILURES_TABLE = "data_test_failures"

BUSINESS_IDS = (
    (model.DIM_CUSTOMER, "customer_id"),
    (model.DIM_PRODUCT, "product_id"),
    (model.DIM_STORE, "store_id"),
    (model.DIM_PROMOTION, "promo_id"),
)
ACCEPTED_VALUES = (
    (model.DIM_CUSTOMER, "segment", model.SEGMENTS),
    (model.DIM_STORE, "channel", model.CHANNELS),
    (model.DIM_PROMOTION, "promo_type", model.PROMO_TYPES),
)
RANGES = (
    (model.DIM_PROMOTION, "discount_pct", "discount_pct BETWEEN 0 AND 1"),
    (model.DIM_PROMOTION, "end_date", "end_date >= start_date"),
    (model.FACT_SALES, "discount_pct", "discount_pct BETWEEN 0 AND 1"),
)


def warehouse_data_tests(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Return the rows with a duplicate business key, an invalid code or an out-of-range value, once per failed test.

    The result is written to `data_test_failures`, overwriting the previous run's output.
    """
    tested_tables = {table for table, *_ in BUSINESS_IDS + ACCEPTED_VALUES + RANGES}
    tables = {table: scan_table(spark, source, table) for table in tested_tables}

    def tag_rows(
        table: model.Table, column: str, test: str, condition: Column
    ) -> DataFrame:
        tags = (
            f"'{table.name}' AS tbl",
            f"'{column}' AS col",
            f"'{test}' AS test",
            f"{table.key} AS row_key",
        )
        return (
            tables[table]
            .filter(condition)
            .selectExpr(*tags, f"CAST({column} AS string) AS value")
        )

    ids = [
        tag_rows(table, column, "unique", F.col(column).isNotNull())
        for table, column in BUSINESS_IDS
    ]
    id_counts = with_group_totals(
        reduce(DataFrame.unionByName, ids), ["tbl", "value"], {"holders": count("*")}
    )
    failures = [
        id_counts.filter("holders > 1").drop("holders"),
        *(
            tag_rows(table, col, "accepted_values", ~F.col(col).isin(*codes))
            for table, col, codes in ACCEPTED_VALUES
        ),
        *(tag_rows(table, col, "range", ~expr(rule)) for table, col, rule in RANGES),
    ]
    failing_rows = reduce(DataFrame.unionByName, failures).drop("value")
    return store_table(
        failing_rows, resolve_output_folder(spark, output_dir), FAILURES_TABLE
    )
