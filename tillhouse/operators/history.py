"""Change log operators: latest records, SCD Type 2 history and point-in-time lookups.

A change log has an id column, `effective_date` and `change_id`. Changes with a null id or date are ignored,
redelivered changes are deduplicated, and results do not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    col,
    collect_list,
    get,
    lag,
    lead,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize


def get_latest_records(
    changes: DataFrame, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the change with the latest effective date for each id, breaking ties by highest `change_id`."""
    return _deduplicate_changes(
        changes, id_column, [], ["effective_date", "change_id"], value_columns
    )


def get_latest_daily_records(
    changes: DataFrame, id_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return the change with the highest `change_id` for each id and effective date."""
    return _deduplicate_changes(
        changes, id_column, ["effective_date"], ["change_id"], value_columns
    )


def build_scd2_history(
    records: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Build SCD Type 2 history from `get_latest_daily_records` output: one row per period of unchanged `value_column`.

    `valid_to` is exclusive, and null for the current version. An id has at most one record per day, so its window
    partition is bounded by the number of calendar days, however often it changed.
    """
    by_date = Window.partitionBy(id_column).orderBy("effective_date")
    is_new_version = (row_number().over(by_date) == 1) | ~col(value_column).eqNullSafe(
        lag(value_column).over(by_date)
    )
    return (
        records.withColumn("opens", is_new_version)
        .filter("opens")
        .select(
            id_column,
            row_number().over(by_date).alias("version"),
            value_column,
            col("effective_date").alias("valid_from"),
            lead("effective_date").over(by_date).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def with_timeline(
    dimension: DataFrame, history: DataFrame, id_column: str, value_column: str
) -> DataFrame:
    """Materialize `dimension` with `timeline`: each id's `build_scd2_history` versions in date order, or null if none.

    Facts can then look up all versions of a key in one equi-join with no fan-out. An id has at most one version
    per day, so the array size is bounded by the number of calendar days.
    """
    sorted_versions = sort_array(
        collect_list(struct("valid_from", col(value_column).alias("value")))
    )
    timelines = materialize(
        history.groupBy(id_column).agg(sorted_versions.alias("timeline"))
    )
    return materialize(join_lookup(dimension, timelines, id_column, "left"))


def value_as_of(date_column: str) -> Column:
    """Return the `timeline` value in effect on `date_column`, or null.

    Uses binary search because the best-selling products also have the most versions.
    """

    def search_step(position: Column, bit: Column) -> Column:
        candidate = position + call_function("shiftleft", lit(1), bit)
        return when(
            get("timeline", candidate - 1)["valid_from"] <= col(date_column), candidate
        ).otherwise(position)

    bits = sequence(length(F.bin(array_size("timeline"))) - 1, lit(0))
    return get("timeline", aggregate(bits, lit(0), search_step) - 1)["value"]


def _deduplicate_changes(
    changes: DataFrame,
    id_column: str,
    group_columns: Sequence[str],
    order_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    latest_record = F.max(struct(*order_columns, *value_columns)).alias("winner")
    valid_changes = changes.filter(
        col(id_column).isNotNull() & col("effective_date").isNotNull()
    )
    return (
        valid_changes.groupBy(id_column, *group_columns)
        .agg(latest_record)
        .select(id_column, *group_columns, "winner.*")
    )
