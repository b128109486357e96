"""Streaming upserts into the product catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import PRODUCT_CHANGES
from tillhouse.operators.history import get_latest_records
from tillhouse.sources.files import Folder
from tillhouse.sources.logged_table import LoggedTable
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_stream,
)

PRODUCT_VALUES = ("product_name", "category", "subcategory", "unit_price", "active")
CATALOG_SCHEMA = ", ".join(
    f"{column} {PRODUCT_CHANGES.columns[column]}"
    for column in ("product_id", *PRODUCT_VALUES, "effective_date", "change_id")
)


def stream_product_catalog(
    spark: SparkSession,
    source: Folder,
    output_dir: Folder | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `product_catalog` with the latest record per product, ordered by effective date and then change ID.

    Existing and incoming records use the same ordering, so backdated or duplicate changes never overwrite newer data.
    Each micro-batch writes only the products it contains, without reading existing records.
    """
    folder = resolve_output_folder(spark, output_dir)
    catalog = LoggedTable(
        spark,
        folder,
        "product_catalog",
        CATALOG_SCHEMA,
        ["product_id"],
        _get_latest_products,
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        catalog.upsert(_get_latest_products(changes, ["product_id"]), batch_id)

    return run_stream(
        read_stream(spark, source, PRODUCT_CHANGES, trigger),
        catalog,
        process_batch,
        trigger,
    )


def _get_latest_products(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    return get_latest_records(changes, *key, PRODUCT_VALUES)
