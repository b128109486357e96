"""Round-robin assignment of dimension rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, try_mod

from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.session import run_concurrently


def round_robin_assign(
    rows: DataFrame, index_col: str, *dimensions: DataFrame
) -> DataFrame:
    """Join each row to each dimension's row at index `index_col` modulo its row count, zero-based in key order.

    A dimension's first column is its key, which must be unique and may have gaps: 5, 9 and 40 are assigned as 5, 9,
    40, 5, 9. Dimension rows are assigned evenly, so no join has a hot key. An empty dimension yields an empty result.
    """
    indexed_dimensions = run_concurrently(
        rows.sparkSession, _index_dimension, dimensions
    )
    # The largest dimensions may need a shuffle, so they are joined while the rows are still narrow.
    for row_count, indexed in sorted(indexed_dimensions, key=lambda entry: -entry[0]):
        rows = (
            rows.withColumn("_seat", try_mod(index_col, lit(row_count)))
            .join(indexed, "_seat")
            .drop("_seat")
        )
    return rows


def _index_dimension(dimension: DataFrame) -> tuple[int, DataFrame]:
    """Return the dimension's row count and its rows with a zero-based index. Contiguous keys avoid a sort."""
    key = dimension.columns[0]
    row_count, min_key, max_key = dimension.agg(
        count("*"), F.min(key), F.max(key)
    ).first()
    if row_count and max_key - min_key + 1 == row_count:
        indexed = dimension.withColumn("_seat", col(key) - min_key)
    else:
        indexed = with_surrogate_key(dimension, "_seat", [key], start=0)
    # Broadcast explicitly: the planner cannot tell that ranking preserves the row count, and would shuffle the other side.
    return row_count, (
        broadcast(indexed)
        if fits_broadcast(dimension.withColumn("_seat", col(key)))
        else indexed
    )
