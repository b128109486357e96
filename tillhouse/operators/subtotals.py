"""Subtotals with an exact distinct count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, grouping, lag, struct


def cube_with_distinct(
    rows: DataFrame,
    keys: tuple[str, str, str],
    sum_cols: Sequence[str],
    distinct_col: str,
    output_col: str,
) -> DataFrame:
    """Cube over three `keys`, summing `sum_cols` and counting distinct non-null `distinct_col` values as `output_col`.

    `rows` must be unique on the keys and `distinct_col`. `all_<key>` is true where a key is rolled up.

    A distinct count inside `cube` would copy and shuffle each row eight times. Instead, this flags the first occurrence
    of each value in each subtotal. The flags are additive, so the cube only processes one pre-aggregated row per key
    combination.
    """
    flags = {}
    for rotation in range(len(keys)):
        # Every subset of three keys is a prefix of one of their three rotations.
        rotated_keys = keys[rotation:] + keys[:rotation]
        for prefix_len in range(len(keys) + 1):
            flags.setdefault(
                _grouping_id(keys, rotated_keys[:prefix_len]),
                _is_first_occurrence(distinct_col, rotated_keys, prefix_len),
            )

    flagged = rows.withColumns(
        {f"_first_{grouping_id}": flag for grouping_id, flag in flags.items()}
    )
    flag_cols = [f"_first_{grouping_id}" for grouping_id in sorted(flags)]
    pre_aggregated = flagged.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in sum_cols),
        *(count_if(column).alias(column) for column in flag_cols),
    )
    return pre_aggregated.cube(*keys).agg(
        *((grouping(key) == 1).alias(f"all_{key}") for key in keys),
        *(F.sum(column).alias(column) for column in sum_cols),
        get(array(*map(F.sum, flag_cols)), F.grouping_id().cast("int")).alias(
            output_col
        ),
    )


def _is_first_occurrence(
    distinct_col: str, order_by: Sequence[str], prefix_len: int
) -> Column:
    """Flag the first row of each non-null `distinct_col` value, grouped by the first `prefix_len` keys of `order_by`."""
    is_not_null = col(distinct_col).isNotNull()
    if prefix_len == len(order_by):
        return is_not_null
    group_key = struct(distinct_col, *order_by[:prefix_len])
    return is_not_null & ~group_key.eqNullSafe(
        lag(group_key).over(Window.partitionBy(distinct_col).orderBy(*order_by))
    )


def _grouping_id(keys: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping_set
    )
