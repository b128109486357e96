"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Its result is materialized
as Parquet in shared storage, so losing an executor only requires recomputing part of one stage. All stages except
the last preserve their input columns and recompute `n_chars` whenever the text changes.

Null and empty texts pass through every stage and are packed as a single end-of-text token. From the second stage on,
rows with a null `doc_id` are dropped and the rest are deduplicated by id. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.pii import find_personal_data, redact
from tillhouse.llm.queries import fit_corpus_toxicity_model, build_packing_plan
from tillhouse.llm.substrings import remove_repeats
from tillhouse.llm.tables import apply_text_operator, read_documents
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.sources.storage import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    model = fit_corpus_toxicity_model(spark, sf_dir)
    return apply_text_operator(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return apply_text_operator(docs, drop_near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words. Documents are kept even if they become empty."""
    return _recompute_n_chars(apply_text_operator(docs, remove_repeats))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a placeholder such as [EMAIL] in place of each piece of personal data."""
    return _recompute_n_chars(
        apply_text_operator(docs, lambda df: redact(find_personal_data(df)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2,048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the documents in `sf_dir`, deleting each intermediate table once the next is written."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize(packing_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("bigint"))
