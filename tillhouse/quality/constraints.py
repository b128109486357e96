"""Row counts and checks of the model's primary key, not-null and foreign key constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, count, count_distinct, expr, inline, lit

from tillhouse.functions.masks import bitmap_agg, bitmap_bucket
from tillhouse.functions.measures import zero_if_null
from tillhouse.model import FACTS, STAR_TABLES, Table
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize
from tillhouse.sources.warehouse import Source, Warehouse, scan_table

Check = tuple[str, str, str]
"""A check identifier: (table, rule, column)."""


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the seven tables."""
    return count_table_rows(
        {table.name: scan_table(spark, source, table) for table in STAR_TABLES}
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its uppercase name (`tbl`) and row count (`cnt`)."""
    counts = (
        df.agg(lit(name.upper()).alias("tbl"), count("*").alias("cnt"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def date_uniqueness_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension's row count and distinct date count, which match unless a date is duplicated."""
    dates = Warehouse(spark, source).dates
    return dates.agg(
        count("*").alias("rows"), count_distinct("full_date").alias("distinct_dates")
    )


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each declared primary key, not-null and foreign key constraint.

    A row violates a primary key if its key is null or duplicated, and a foreign key if its non-null key is missing
    from the dimension. Checks with no violations are reported with 0.
    """
    tables = {table: scan_table(spark, source, table) for table in STAR_TABLES}
    null_counts = [
        _aggregate_checks(
            df,
            {
                (table.name, "not_null", column): f"count_if({column} IS NULL)"
                for column in table.required
            },
        )
        for table, df in tables.items()
        if table.required
    ]
    return reduce(DataFrame.unionByName, null_counts, _count_key_violations(tables))


def _count_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count primary and foreign key violations in one shuffle, without joining facts to dimensions.

    All occurrences of a key value, as a primary or foreign key, are aggregated into one row per value. Hot keys are
    therefore pre-aggregated before the shuffle.
    """
    table_ids = {table: position for position, table in enumerate(tables)}
    sources = [
        (table, table, _find_duplicate_key_candidates(df, table))
        for table, df in tables.items()
    ]
    sources += [
        (owner, table, df) for table, df in tables.items() for owner in table.references
    ]
    key_occurrences = [
        df.selectExpr(
            f"{table_ids[owner]} AS owner",
            f"{owner.key} AS value",
            f"{table_ids[table]} AS found_in",
        )
        for owner, table, df in sources
    ]
    reference_counts = [
        expr(f"count_if(found_in = {table_ids[fact]}) AS {fact.name}") for fact in FACTS
    ]
    key_counts = (
        reduce(DataFrame.unionByName, key_occurrences)
        .groupBy("owner", "value")
        .agg(expr("count_if(found_in = owner) AS held"), *reference_counts)
    )
    checks = {}
    for table in tables:
        pk_violation = f"owner = {table_ids[table]} AND (held > 1 OR value IS NULL)"
        checks[table.name, "primary_key", table.key] = (
            f"sum(held) FILTER (WHERE {pk_violation})"
        )
        for dimension in table.references:
            fk_violation = (
                f"owner = {table_ids[dimension]} AND held = 0 AND value IS NOT NULL"
            )
            checks[table.name, "foreign_key", dimension.key] = (
                f"sum({table.name}) FILTER (WHERE {fk_violation})"
            )
    return _aggregate_checks(key_counts, checks)


def _find_duplicate_key_candidates(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that need a primary key check: all rows of a dimension, but only the candidates of a fact.

    Each bucket of 64 consecutive key values is aggregated into a bitmap, and contains a null or duplicate key only
    if it has more rows than set bits. Keys increase in load order, so this shuffles one row per 64 sales instead of
    one per sale.
    """
    if table not in FACTS:
        return df
    keys = df.select(table.key, zero_if_null(bitmap_bucket(table.key)).alias("run"))
    buckets = keys.groupBy("run").agg(
        (count("*") > zero_if_null(bit_count(bitmap_agg(table.key)))).alias("crowded")
    )
    return join_lookup(keys, materialize(buckets.filter("crowded")), "run")


def _aggregate_checks(df: DataFrame, checks: Mapping[Check, str]) -> DataFrame:
    """Evaluate all check aggregates in a single pass over `df`, and return one row per check."""
    struct_exprs = ", ".join(
        f"struct('{table}' AS tbl, '{rule}' AS rule, '{column}' AS col, coalesce({agg_expr}, 0) AS violations)"
        for (table, rule, column), agg_expr in checks.items()
    )
    return df.selectExpr(f"array({struct_exprs}) AS results").select(inline("results"))
