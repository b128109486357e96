"""Synthetic data generators. Values are deterministic per row number, so task retries produce the same data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64


def random_int(
    row_number: Column, bounds: tuple[int, int], seed: int, stream: str
) -> Column:
    """Return a uniformly distributed integer within `bounds`, inclusive. Each `stream` is an independent sequence."""
    low, high = bounds
    return (
        pmod(xxhash64(lit(f"{seed}:{stream}"), row_number), lit(high - low + 1)) + low
    )


def round_robin(row_number: Column, values: Sequence) -> Column:
    """Cycle through `values` by row number."""
    return get(lit(list(values)), (row_number % len(values)).cast("int"))
