"""Row numbers, ranks and running totals over window partitions too large for a single task.

A window function sorts each partition in a single task. These operators first split the rows into range buckets at
sampled boundaries. Each bucket is ranked independently, then offset by the totals of the preceding buckets in its
partition.

The input is scanned several times, so pass a materialized table or a DataFrame that is equally cheap and deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    pmod,
    rank,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions.measures import zero_if_null
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.slicing import SlicePlan, plan_slices


def with_surrogate_key(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    step: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Add the gap-free keys `start`, `start + step`, ... in ascending order of `order_by`, nulls first.

    Rows that tie on `order_by` still get distinct keys, but are processed in a single task and in arbitrary order.
    """
    slice_plan = plan_slices(rows, slices)
    if slice_plan.slices == 1:
        position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return rows.withColumn(name, (position - 1) * step + start)

    bucketed = with_range_bucket(rows, slice_plan, order_by)
    numbered = bucketed.withColumn(
        name, row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    )
    position = zero_if_null("_rows_before") + col(name)
    return _with_offsets(numbered, bucketed).select(
        *rows.columns, ((position - 1) * step + start).alias(name)
    )


def with_rank(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    descending: bool = False,
    running: Mapping[str, str] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add the rank column `name`: 1 plus the number of rows in the same partition that sort strictly earlier.

    Nulls sort first in ascending order and last in descending order. `running` maps running total column names to
    input columns, which are summed over all preceding and tied rows, treating null as 0. Any fraction of the rows
    may tie without causing skew, as long as those rows differ in some other column.
    """
    running = running or {}
    sort_order = [desc(column) if descending else asc(column) for column in order_by]
    slice_plan = plan_slices(rows, slices)
    if slice_plan.slices == 1:
        return rows.withColumns(
            _window_rank_columns(partition_by, sort_order, name, running)
        )

    bucketed = with_range_bucket(rows, slice_plan, [*partition_by, *order_by])
    salt = when(
        _is_boundary_bucket(), pmod(xxhash64(*rows.columns), lit(slice_plan.slices))
    )
    ranked = bucketed.withColumn("_salt", salt).withColumns(
        _window_rank_columns(
            ["_range", "_salt", *partition_by], sort_order, name, running
        )
    )
    global_columns = {name: zero_if_null("_rows_before") + col(name)}
    for total_name in running:
        within_bucket = when(_is_boundary_bucket(), col(f"_{total_name}")).otherwise(
            col(total_name)
        )
        global_columns[total_name] = (
            zero_if_null(f"_{total_name}_before") + within_bucket
        )
    ranked_with_offsets = _with_offsets(
        ranked, bucketed, partition_by, descending, running
    )
    return ranked_with_offsets.withColumns(global_columns).select(
        *rows.columns, *global_columns
    )


def _window_rank_columns(
    partition_by: Sequence[str],
    sort_order: Sequence[Column],
    name: str,
    running: Mapping[str, str],
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_by).orderBy(*sort_order)
    totals = {
        total_name: F.sum(zero_if_null(column)).over(window)
        for total_name, column in running.items()
    }
    return {name: rank().over(window).cast("bigint"), **totals}


def with_range_bucket(
    rows: DataFrame, slice_plan: SlicePlan, columns: Sequence[str]
) -> DataFrame:
    """Add `_range`, a bucket id that is non-decreasing in the sort order of `columns`.

    Even buckets hold the values between boundaries. Each boundary value gets its own odd bucket, and a frequent value
    is almost certain to be a boundary. Rows in such a bucket all tie, so they need no sorting and can go to any task.

    The binary search is unrolled into one projection per step for codegen; a loop in `aggregate` would be interpreted.
    """
    key = struct(*columns)
    boundaries = _compute_range_boundaries(slice_plan, key)
    array_type = ArrayType(rows.select(*columns).schema)

    def get_boundary(candidates: Sequence[str]) -> Column:
        return get(from_json(lit(f"[{','.join(candidates)}]"), array_type), "_range")

    def with_next_bit(bucketed: DataFrame, bit: Column) -> DataFrame:
        return bucketed.withColumn(
            "_range", F.expr("_range * 2") + when(bit, 1).otherwise(0)
        )

    rows = rows.withColumn("_range", lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        stride = 1 << level
        rows = with_next_bit(
            rows, get_boundary(boundaries[stride - 1 :: 2 * stride]) < key
        )
    return with_next_bit(rows, get_boundary(boundaries) == key)


def _compute_range_boundaries(slice_plan: SlicePlan, key: Column) -> list[str]:
    """Return sorted, evenly spaced sample keys, at most one per slice, as JSON so that many fit in one literal."""
    sampled_keys = slice_plan.sample.agg(sort_array(collect_list(key)).alias("keys"))
    boundaries_expr = f"filter(keys, (key, position) -> (position + 1) % ceil(size(keys) / {slice_plan.slices}) = 0)"
    [[boundaries]] = sampled_keys.selectExpr(
        f"transform({boundaries_expr}, key -> to_json(key))"
    ).collect()
    return list(dict.fromkeys(boundaries))


def _is_boundary_bucket() -> Column:
    return col("_range") % 2 == 1


def _with_offsets(
    ranked: DataFrame,
    bucketed: DataFrame,
    partition_by: Sequence[str] = (),
    descending: bool = False,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the totals of the row's bucket (`_rows`, `_<total>`) and of preceding ones (`..._before`, null meaning 0).

    Only one window partition can span into a bucket from a preceding one, and a boundary bucket contains only one
    partition. At most one row per bucket is therefore broadcast, regardless of the number of partitions.
    """
    aggregates = {
        "_rows": count("*"),
        **{
            f"_{name}": F.sum(zero_if_null(column))
            for name, column in (running or {}).items()
        },
    }
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(desc("_range") if descending else asc("_range"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy("_range", *partition_by)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(preceding_window)
                for name in aggregates
            }
        )
        .filter(col("_rows_before").isNotNull() | _is_boundary_bucket())
    )
    return join_null_safe(ranked, broadcast(offsets), ["_range", *partition_by], "left")
