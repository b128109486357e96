"""Readers for the corpus tables, and handling of null and duplicate ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, max_by, struct, to_json

from tillhouse.operators.sizes import estimate_stored_bytes
from tillhouse.sources.files import Folder, table_path
from tillhouse.sources.storage import materialize

_SMALL_TABLE_BYTES = 64 * 1024**2


def read_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the documents table: `doc_id`, `text` and any other columns."""
    return _repartition_if_small(spark.read.parquet(table_path(folder, "documents")))


def read_labels(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the toxicity labels for a subset of the documents: `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(table_path(folder, "labels"))


def read_pages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return _repartition_if_small(spark.read.parquet(table_path(folder, "pages")))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate the rest by id, keeping the row whose text sorts last.

    Uniqueness is checked on the id column first, so no text is shuffled when the ids are already unique.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    [[n_rows, n_distinct_ids]] = valid_docs.agg(
        count("*"), count_distinct("doc_id")
    ).collect()
    if n_rows == n_distinct_ids:
        return valid_docs
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return materialize(
        valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def apply_text_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `operator` and return its output with exactly the columns of `documents`.

    All columns except `doc_id` and `text` are temporarily aliased so that the operator cannot overwrite them.
    """
    columns = documents.columns
    aliases = [
        name if name in ("doc_id", "text") else f"_passing_{idx}"
        for idx, name in enumerate(columns)
    ]
    return operator(documents.toDF(*aliases)).select(*aliases).toDF(*columns)


def _repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores, as text costs far more to process than to shuffle."""
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_stored_bytes(table) <= _SMALL_TABLE_BYTES
        and len(table.inputFiles()) < parallelism
    )
    return table.repartition(parallelism) if needs_repartition else table
