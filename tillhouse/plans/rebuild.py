"""Full rebuild of the warehouse's catalog tables from source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIMENSIONS, FACTS, STAR_TABLES, Table
from tillhouse.operators.ranking import with_surrogate_key
from tillhouse.quality.constraints import count_table_rows
from tillhouse.reports.views import CATALOG_VIEWS, create_views
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import attach_warehouse, create_warehouse, load_table
from tillhouse.sources.files import Folder
from tillhouse.sources.journal import Journal
from tillhouse.sources.storage import resolve_output_folder
from tillhouse.sources.warehouse import Source, Warehouse, scan_table


def rebuild_warehouse(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    namespace: str = "retail",
    partition_facts: bool = False,
) -> DataFrame:
    """Rebuild the seven tables and two views in `namespace` from the source, and return their row counts.

    Rows are written unchanged. A null in a required column fails the load.
    """
    _copy_source(
        spark,
        source,
        resolve_output_folder(spark, output_dir, apart_from=source),
        namespace,
        partition_facts,
    )
    names = [table.name for table in STAR_TABLES] + list(CATALOG_VIEWS)
    return count_table_rows(
        {name: spark.table(f"{namespace}.{name}") for name in names}
    )


def populate_warehouse(
    spark: SparkSession,
    namespace: str,
    folder: Folder,
    get_df: Callable[[Table], DataFrame],
    partition_facts: bool,
) -> None:
    """Recreate the tables, load the dimensions and then the facts from `get_df(table)`, and create the views."""
    create_warehouse(spark, namespace, folder, partition_facts)
    for tables in (DIMENSIONS, FACTS):
        run_concurrently(
            spark, lambda table: load_table(get_df(table), table, namespace), tables
        )
    create_views(spark, namespace)
    _open_completion_journal(spark, folder).update(filled=True)


def open_warehouse(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None,
    namespace: str,
    partition_facts: bool,
) -> tuple[str, str]:
    """Open or create the warehouse in `output_dir`, and return its folder and namespace.

    If there is no completed warehouse, one is built from the source under `namespace`. An existing warehouse keeps
    its namespace, data and layout, and is registered in the catalog if it is not there yet.
    """
    folder = resolve_output_folder(spark, output_dir)
    journal = _open_completion_journal(spark, folder)
    if journal.get("filled"):
        namespace = journal.get("catalog_name").rpartition(".")[0]
        attach_warehouse(spark, namespace, folder)
        if not all(
            spark.catalog.tableExists(f"{namespace}.{view}") for view in CATALOG_VIEWS
        ):
            create_views(spark, namespace)
    else:
        _copy_source(
            spark,
            source,
            resolve_output_folder(spark, folder, apart_from=source),
            namespace,
            partition_facts,
        )
    return folder, namespace


def assign_surrogate_keys(
    spark: SparkSession, source: Source, start: int = 1, step: int = 1
) -> DataFrame:
    """Assign each sale a gap-free surrogate key, by date and then load order, to renumber a fact table with gaps."""
    sales = Warehouse(spark, source).sales.select("sales_id", "date_key")
    return with_surrogate_key(
        sales, "surrogate_key", ["date_key", "sales_id"], start, step
    )


def _copy_source(
    spark: SparkSession,
    source: Source,
    folder: Folder,
    namespace: str,
    partition_facts: bool,
) -> None:
    # Open every input first so that a missing one fails the job before any table is dropped.
    inputs = {table: scan_table(spark, source, table) for table in STAR_TABLES}
    populate_warehouse(spark, namespace, folder, inputs.__getitem__, partition_facts)


def _open_completion_journal(spark: SparkSession, folder: Folder) -> Journal:
    """Open the journal that holds the completion marker. It is the first one a rebuild clears."""
    return Journal(spark, folder, STAR_TABLES[0].name)
