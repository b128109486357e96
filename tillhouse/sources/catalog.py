"""Register the warehouse tables in a Spark catalog for SQL users and other tools."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillhouse.model import DIMENSIONS, FACTS, STAR_TABLES, Table
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.sources.files import Folder, SharedPath, table_path
from tillhouse.sources.journal import Journal
from tillhouse.sources.storage import materialize, count_stored_rows


def create_warehouse(
    spark: SparkSession, namespace: str, folder: Folder, partition_facts: bool = False
) -> None:
    """Create `namespace` if needed, then create or replace its seven star schema tables with empty ones.

    The tables are stored in `folder` using the standard source layout. With `partition_facts`, fact tables are
    partitioned by day, which is worthwhile once a day has enough data to fill a file.
    """
    _validate_namespace(namespace)
    for table in STAR_TABLES:
        partitioning = "date_key" if partition_facts and table in FACTS else ""
        Journal(spark, folder, table.name).restart(
            partitioning=partitioning, catalog_name=f"{namespace}.{table.name}"
        )
    existing_tables = [
        table
        for table in STAR_TABLES
        if SharedPath(spark, table_path(folder, table.name)).exists()
    ]
    _register_tables(spark, namespace, folder)
    for table in existing_tables:
        empty_df = spark.read.schema(
            spark.table(f"{namespace}.{table.name}").schema
        ).parquet()
        empty_df.write.insertInto(f"{namespace}.{table.name}", overwrite=True)


def attach_warehouse(spark: SparkSession, namespace: str, folder: Folder) -> None:
    """Point `namespace` at the tables `create_warehouse` created in `folder`, unless it already points there."""
    table_name = f"{_validate_namespace(namespace)}.{FACTS[-1].name}"
    if spark.catalog.tableExists(table_name):
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
        }
        if (
            SharedPath(spark, details["Location"]).uri()
            == SharedPath(spark, table_path(folder, FACTS[-1].name)).uri()
        ):
            return
    for table in STAR_TABLES:
        Journal(spark, folder, table.name).update(
            catalog_name=f"{namespace}.{table.name}"
        )
    _register_tables(spark, namespace, folder)


def read_catalog_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Return the seven tables in `namespace` by name, for use as a report source."""
    return {
        table.name: spark.table(f"{namespace}.{table.name}") for table in STAR_TABLES
    }


def count_catalog_rows(spark: SparkSession, table_name: str) -> int:
    """Return the row count of a catalog table, using file footers for Parquet tables."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table_name}").collect()
    }
    if details.get("Provider") != "parquet":
        return spark.table(table_name).count()
    [row_count] = count_stored_rows(spark, [details["Location"]])
    return row_count


def load_table(df: DataFrame, table: Table, namespace: str) -> None:
    """Append `df` to a table in `namespace`, matching columns by name and casting them to the declared types.

    Missing columns get their default or null. A missing identity key is generated starting after the current maximum.
    Explicit nulls are preserved, and fail the whole load if the column is required.
    """
    table_name = f"{namespace}.{table.name}"
    target_df = df.sparkSession.table(table_name)
    df = df.toDF(*(column.lower() for column in df.columns))
    if unknown_columns := [
        column for column in df.columns if column not in table.columns
    ]:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    if table.identity and table.key not in df.columns:
        indexed_df = materialize(
            df.withColumn("_arrival", monotonically_increasing_id())
        )
        df = with_identity_keys(indexed_df, target_df, table.key, order_by=["_arrival"])

    typed_df = df.selectExpr(
        *(
            _column_value_sql(table, column, column in df.columns)
            for column in target_df.columns
        )
    )
    is_partitioned = target_df.columns != list(table.columns)
    (
        typed_df.hint("rebalance", "date_key") if is_partitioned else typed_df
    ).write.insertInto(table_name)


def with_identity_keys(
    df: DataFrame, existing_df: DataFrame, key: str, order_by: list[str]
) -> DataFrame:
    """Add consecutive identity keys to `df`, starting after the maximum `key` in `existing_df`."""
    [max_key] = existing_df.agg(F.max(key)).first()
    return with_surrogate_key(df, key, order_by, start=(max_key or 0) + 1)


def _register_tables(spark: SparkSession, namespace: str, folder: Folder) -> None:
    """Register external tables over `folder` with the partitioning in their journals. No data is modified."""
    folder = SharedPath(spark, folder).uri()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_string(folder)}"
    )
    for table in FACTS + DIMENSIONS:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{table.name}")
    for table in STAR_TABLES:
        path = table_path(folder, table.name)
        partitioning = Journal(spark, folder, table.name).get("partitioning")
        SharedPath(spark, path).make_folder()
        partition_clause = f"PARTITIONED BY ({partitioning})" if partitioning else ""
        spark.sql(
            f"CREATE TABLE {namespace}.{table.name} ({_column_definitions_sql(table)}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'static') {partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        if partitioning:
            spark.catalog.recoverPartitions(f"{namespace}.{table.name}")


def _column_value_sql(table: Table, column: str, is_provided: bool) -> str:
    expr = f"CAST({column if is_provided else table.defaults.get(column, 'NULL')} AS {table.columns[column]})"
    if column == table.key or column in table.required:
        expr = f"coalesce({expr}, raise_error('{table.name}.{column} may not be null'))"
    return f"{expr} AS {column}"


def _column_definitions_sql(table: Table) -> str:
    return ", ".join(
        f"{column} {data_type}"
        + (f" DEFAULT {table.defaults[column]}" if column in table.defaults else "")
        for column, data_type in table.columns.items()
    )


def _validate_namespace(namespace: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", namespace, re.ASCII):
        raise ValueError(f"not a plain namespace name: {namespace!r}")
    return namespace


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
