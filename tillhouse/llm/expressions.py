"""Column expression helpers for text operators built on native Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return extract_matches(text, WORD)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a lambda for every element, and the optimizer inlines even named columns
    there, making the cost quadratic in the text length. Binding the value to a lambda variable avoids this.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, ..., `count` - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, in log n passes that each double the stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def run_scan(initial: Column) -> Column:
        return aggregate(index_range(length(F.bin(size(initial)))), initial, scan_step)

    return evaluate_once(values, run_scan)


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of `struct_col` as the columns `names`, replacing any existing columns with those names.

    The struct is unpacked with a generator so that it is not re-evaluated for each field or by a downstream filter.
    """
    temp_names = [f"_new_{name}" for name in names]
    unpacked_df = df.drop(*temp_names).select(
        "*", inline_outer(array(struct_col)).alias(*temp_names)
    )
    return unpacked_df.drop(*names).withColumnsRenamed(dict(zip(temp_names, names)))
