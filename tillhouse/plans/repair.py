"""Repair of the data quality issues that the audits detect in a stored warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, posexplode, when

from tillhouse.functions.measures import GROSS_TOTAL_TYPE, gross_amount, zero_if_null
from tillhouse.model import DIM_DATE, DIMENSIONS, FACT_SALES, FACTS, STAR_TABLES, Table
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.feed_load import open_sales_table, update_ledger
from tillhouse.plans.rebuild import open_warehouse
from tillhouse.quality.audits import find_duplicate_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.storage import materialize
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.warehouse import Source

PLACEHOLDERS_TABLE = "placeholder_keys"
PLACEHOLDERS_SCHEMA = (
    f"tbl string, row_key bigint, sale_count bigint, gross_revenue {GROSS_TOTAL_TYPE}"
)

_METRICS = ("sale_count", "gross_revenue")

Tables = dict[Table, StoredTable]


def repair_warehouse(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    namespace: str = "retail_repaired",
    partition_facts: bool = False,
) -> DataFrame:
    """Remove duplicate and unknown-date rows from the facts in `output_dir`, and insert placeholders for orphan keys.

    If there is no warehouse yet, one is built from the source first, under `namespace`. Removed rows are kept in full
    in `removed_fact_sales` and `removed_fact_web_traffic`. A placeholder is a dimension row with only its key set.
    Every step is logged before it is applied, so a rerun resumes an interrupted repair without repeating any step.

    Returns every row removed (`repeat`, `undated`) or inserted (`placeholder`) by this or an earlier repair of the
    warehouse, with the count and gross revenue of the affected sales.
    """
    folder, _ = open_warehouse(spark, source, output_dir, namespace, partition_facts)
    tables = {FACT_SALES: open_sales_table(spark, folder)}
    tables |= {
        t: StoredTable(spark, folder, t.name, t.schema, [t.key])
        for t in STAR_TABLES
        if t is not FACT_SALES
    }
    update_ledger(tables[FACT_SALES])
    quarantines = run_concurrently(
        spark, lambda fact: _quarantine_invalid_rows(fact, tables), FACTS
    )
    # Reuse one scan of the repaired facts for the placeholders and the final validation, unless their files change.
    scanned_files = _list_fact_files(tables)
    uses = materialize(_aggregate_key_references(tables))
    placeholders = _insert_placeholders(tables, uses)
    if _list_fact_files(tables) != scanned_files:
        uses = _aggregate_key_references(tables)
    if not _find_orphan_keys(tables, uses).isEmpty():
        raise RuntimeError(
            f"the facts in {folder} still use unknown keys; is another job writing to them?"
        )

    actions = [placeholders.withColumn("action", lit("placeholder"))]
    for fact, removed in zip(FACTS, quarantines):
        labels = {"tbl": lit(fact.name), "row_key": col(fact.key)}
        actions.append(_with_sales_metrics(removed, fact).withColumns(labels))
    return reduce(
        DataFrame.union,
        (df.select("tbl", "row_key", "action", *_METRICS) for df in actions),
    )


def _quarantine_invalid_rows(fact: Table, tables: Tables) -> DataFrame:
    """Quarantine a fact table's invalid rows, rewriting only the affected partitions. Return all quarantined rows."""
    target, rows = tables[fact], tables[fact].read()
    quarantine = target.companion(
        f"removed_{fact.name}", f"{target.schema.toDDL()}, action string", [fact.key]
    )
    date_keys = tables[DIM_DATE].read().select("date_key", lit(True).alias("dated"))
    flagged = join_lookup(rows, date_keys, "date_key", "left")
    has_unknown_date = col("dated").isNull()
    if fact is FACT_SALES:
        # A duplicate sale that also has an unknown date is classified as `repeat`.
        invalid = find_duplicate_sales(flagged, also=has_unknown_date)
        action = when(col("is_copy"), "repeat").otherwise("undated")
    else:
        invalid = flagged.filter(has_unknown_date)
        action = lit("undated")
    invalid = materialize(invalid.select(*rows.columns, action.alias("action")))
    if not invalid.isEmpty():
        quarantine.append_new(invalid)
        partitions = target.parts_of(invalid)
        target.rewrite(
            join_lookup(
                target.read(partitions), invalid.select(fact.key), fact.key, "left_anti"
            ),
            partitions,
        )
    return quarantine.read()


def _insert_placeholders(tables: Tables, uses: DataFrame) -> DataFrame:
    """Insert a placeholder dimension row for each orphan key, and return the audit log of all placeholders."""
    audit_log = tables[FACT_SALES].companion(
        PLACEHOLDERS_TABLE, PLACEHOLDERS_SCHEMA, ["tbl", "row_key"]
    )
    orphans = materialize(_find_orphan_keys(tables, uses))
    affected_dims = {name for [name] in orphans.select("tbl").distinct().collect()}

    def insert(dimension: Table) -> None:
        keys = orphans.filter(col("tbl") == dimension.name)
        placeholder_columns = {
            **dict.fromkeys(dimension.columns, lit(None)),
            dimension.key: col("row_key"),
        }
        tables[dimension].append_new(
            tables[dimension].conformed(keys.withColumns(placeholder_columns))
        )

    if affected_dims:
        audit_log.append_new(orphans)
        run_concurrently(
            orphans.sparkSession,
            insert,
            [table for table in DIMENSIONS if table.name in affected_dims],
        )
    return audit_log.read()


def _find_orphan_keys(tables: Tables, uses: DataFrame) -> DataFrame:
    """Return the keys in `uses` that are missing from their dimension, violating one of the eight foreign keys.

    `uses` is the output of `_aggregate_key_references`.
    """
    dimension_keys = (
        tables[dimension]
        .read()
        .selectExpr(
            f"'{dimension.name}' AS tbl", f"{dimension.key} AS row_key", "true AS held"
        )
        for dimension in DIMENSIONS
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            dimension_keys,
            uses,
        )
        .groupBy("tbl", "row_key")
        .agg(F.count("held").alias("held"), *_sum_metrics())
        .filter("held = 0")
    )


def _aggregate_key_references(tables: Tables) -> DataFrame:
    """Sum sales metrics for each dimension key the stored facts reference, pre-aggregating before the shuffle."""
    references = []
    for fact in FACTS:
        keys = (
            dimension.key if dimension in fact.references else lit(None)
            for dimension in DIMENSIONS
        )
        exploded_keys = posexplode(array(*keys)).alias("position", "row_key")
        references.append(
            _with_sales_metrics(tables[fact].read(), fact).select(
                exploded_keys, *_METRICS
            )
        )
    non_null_references = reduce(DataFrame.union, references).filter(
        "row_key IS NOT NULL"
    )
    # A dimension's position is cheaper to group by and to shuffle than its name.
    totals = non_null_references.groupBy("position", "row_key").agg(*_sum_metrics())
    dimension_name = get(lit([dimension.name for dimension in DIMENSIONS]), "position")
    return totals.select(dimension_name.alias("tbl"), "row_key", *_METRICS)


def _list_fact_files(tables: Tables) -> set[str]:
    return {file for fact in FACTS for file in tables[fact].read().inputFiles()}


def _sum_metrics() -> list[Column]:
    return [zero_if_null(F.sum(metric)).alias(metric) for metric in _METRICS]


def _with_sales_metrics(rows: DataFrame, fact: Table) -> DataFrame:
    count, revenue = (
        (lit(1), gross_amount()) if fact is FACT_SALES else (lit(0), lit(0))
    )
    return rows.withColumns(
        {
            "sale_count": count.cast("bigint"),
            "gross_revenue": revenue.cast(GROSS_TOTAL_TYPE),
        }
    )
