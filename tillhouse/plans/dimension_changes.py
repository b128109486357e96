"""Jobs that apply change logs to the customer dimension and the SCD Type 2 history tables.

Changes without an id or an effective date are ignored. For each id and day, only the last recorded change is used.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tillhouse.model import AMOUNT_TYPE, DIM_CUSTOMER, Table
from tillhouse.operators.history import (
    get_latest_daily_records,
    get_latest_records,
    build_scd2_history,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.catalog import with_identity_keys
from tillhouse.sources.files import Folder
from tillhouse.sources.logged_table import LoggedTable
from tillhouse.sources.storage import materialize, resolve_output_folder, store_table
from tillhouse.sources.warehouse import Source, Warehouse

PRICE_RECORDS_SCHEMA = f"product_id string, effective_date date, change_id bigint, unit_price {AMOUNT_TYPE}"
PRICE_HISTORY_SCHEMA = f"product_id string, unit_price {AMOUNT_TYPE}, valid_from date, valid_to date, is_current boolean"


def customer_segment_history(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of customer segments, overwriting any previous build. `valid_to` is exclusive."""
    records = get_latest_daily_records(
        Warehouse(spark, source).customer_changes, "customer_id", ["segment"]
    )
    history = build_scd2_history(records, "customer_id", "segment")
    return store_table(
        history, resolve_output_folder(spark, output_dir), "customer_segment_history"
    )


def merge_product_price_history(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    opening_day: date = date(2025, 1, 1),
) -> DataFrame:
    """Load the initial SCD Type 2 price history from changes recorded before `opening_day`, then merge the rest.

    If `output_dir` already contains a history, only the missing changes are merged.
    """
    changes = Warehouse(spark, source).product_changes
    folder = resolve_output_folder(spark, output_dir)
    records, _ = _open_price_tables(spark, folder)
    if not records.exists():
        in_initial_load = col("recorded_at") < lit(opening_day).cast("timestamp_ntz")
        merge_price_changes(changes.filter(in_initial_load), folder)
        changes = changes.filter(~in_initial_load)
    return merge_price_changes(changes, folder)


def merge_price_changes(changes: DataFrame, output_dir: Folder) -> DataFrame:
    """Merge new or backdated product changes into `product_price_history`, and return that table.

    A change that repeats the previous price creates no version, unless a backdated change is later inserted before it.
    The history alone cannot capture this, so each product's daily records are also kept in `product_price_records`.
    Versions are recomputed and rewritten only for products with a new record.
    """
    records, history = _open_price_tables(changes.sparkSession, output_dir)
    existing = records.read()
    is_superseded = expr(
        "new.product_id = old.product_id AND new.effective_date = old.effective_date AND new.change_id <= old.change_id"
    )
    new_records = materialize(
        _get_daily_prices(changes)
        .alias("new")
        .join(existing.alias("old"), is_superseded, "left_anti")
    )
    if not new_records.isEmpty():
        affected = existing.join(
            new_records.select("product_id").distinct(), "product_id", "left_semi"
        ).unionByName(new_records)
        # Upsert the records last: until they are written, a rerun treats the same changes as new and repeats both steps.
        history.upsert(
            build_scd2_history(_get_daily_prices(affected), "product_id", "unit_price")
        )
        records.upsert(new_records)
    return history.read()


def upsert_customers(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Apply each customer's latest change, and return the full dimension with this run's `action` per row.

    The target dimension is in `output_dir` and is initialized from the source if missing. All rows matching a changed
    id are updated and keep their surrogate keys; a new id is inserted with the next available key.
    """
    wh = Warehouse(spark, source)
    dimension = open_dimension_table(
        spark, resolve_output_folder(spark, output_dir, apart_from=source), DIM_CUSTOMER
    )
    if not dimension.exists():
        dimension.upsert(wh.customers)

    def assign_keys(new_rows: DataFrame) -> DataFrame:
        return with_identity_keys(
            new_rows, dimension.read(), "customer_key", order_by=["customer_id"]
        )

    actions = upsert_changes(
        dimension, DIM_CUSTOMER, wh.customer_changes, assign_keys
    ).select("customer_key", "action")
    return (
        dimension.read()
        .join(actions, "customer_key", "left")
        .fillna({"action": "unchanged"})
    )


def open_dimension_table(
    spark: SparkSession, folder: Folder, table: Table
) -> LoggedTable:
    return LoggedTable(spark, folder, table.name, table.schema, [table.key])


def upsert_changes(
    dimension: LoggedTable,
    table: Table,
    changes: DataFrame,
    assign_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the latest change per business key, and return the inserted and updated rows with their `action`.

    `assign_keys` adds surrogate keys to rows whose business key is not yet in the dimension.
    """
    surrogate_key, business_key, *value_cols = table.columns
    latest = materialize(
        get_latest_records(changes, business_key, value_cols).select(
            business_key, *value_cols
        )
    )
    existing = dimension.read().select(
        surrogate_key, business_key, struct(*value_cols).alias("before")
    )
    updated = join_lookup(existing, latest, business_key).filter(
        ~struct(*value_cols).eqNullSafe(col("before"))
    )
    changed = updated.drop("before").withColumn("action", lit("updated"))
    new_rows = materialize(
        latest.join(existing.select(business_key).distinct(), business_key, "left_anti")
    )
    if not new_rows.isEmpty():
        changed = changed.unionByName(
            assign_keys(new_rows).withColumn("action", lit("inserted"))
        )
    changed = materialize(changed)
    if not changed.isEmpty():
        dimension.upsert(changed)
    return changed


def _open_price_tables(
    spark: SparkSession, folder: Folder
) -> tuple[LoggedTable, LoggedTable]:
    return (
        LoggedTable(
            spark,
            folder,
            "product_price_records",
            PRICE_RECORDS_SCHEMA,
            ["product_id", "effective_date"],
        ),
        LoggedTable(
            spark, folder, "product_price_history", PRICE_HISTORY_SCHEMA, ["product_id"]
        ),
    )


def _get_daily_prices(changes: DataFrame) -> DataFrame:
    return get_latest_daily_records(changes, "product_id", ["unit_price"])
