"""Reports that run each operator over a full corpus with production settings.

Each report takes a Spark session and the folder containing the corpus tables. When an operator's output is as large
as the corpus, the report returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.bpe import ID_TYPE, encode_and_decode, resolve_tokenizer_path
from tillhouse.llm.expressions import text_or_empty, split_words
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.licenses import summarize_licenses
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.pii import DISCOVERED_KIND, PII_FORMATS, find_personal_data
from tillhouse.llm.quality import rate_quality
from tillhouse.llm.substrings import remove_repeats
from tillhouse.llm.syncmers import with_fingerprint
from tillhouse.llm.tables import read_documents, read_labels, read_pages, select_texts
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillhouse.sources.files import Folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def quality_rules(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's word, symbol and repetition counts, whether it is kept, and its failed rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    rated = rate_quality(select_texts(read_documents(spark, folder)))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return rated.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def personal_data(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's PII counts by kind, the SHA-256 of its known-format spans, and all of its spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(select_texts(read_documents(spark, folder))).select(
        "doc_id",
        *map(count_spans, PII_FORMATS),
        sha2(
            serialize_spans(
                F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
            ),
            256,
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def bpe_round_trip(
    spark: SparkSession, folder: Folder, tokenizer_dir: Folder | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    return encode_and_decode(
        select_texts(read_documents(spark, folder)), tokenizer_path
    ).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, folder: Folder) -> DataFrame:
    """Each document's group of near duplicates and number of links, on five-word shingles at a similarity of 0.8."""
    return find_near_duplicate_groups(read_documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's count of words that repeat an earlier 20-word passage, and the SHA-256 of the rest."""
    remaining_text = array_join(split_words(text_or_empty()), " ")
    deduplicated = remove_repeats(select_texts(read_documents(spark, folder)))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def document_fingerprints(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's fingerprint: the closed syncmers among its eight-word shingles."""
    return with_fingerprint(select_texts(read_documents(spark, folder))).drop("text")


def best_fit_packing(
    spark: SparkSession, folder: Folder, tokenizer_dir: Folder | None = None
) -> DataFrame:
    """Return the sequence id and offset of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(read_documents(spark, folder), tokenizer_dir)


def license_scan(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the known licenses declared in each document and their most restrictive terms."""
    summary = summarize_licenses(read_documents(spark, folder))
    return summary.withColumn("licenses", array_join("licenses", ","))


def html_extraction(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the main text of each web page and its length."""
    extracted = extract_main_text(read_pages(spark, folder))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training for evaluation."""
    scored = score_toxicity(
        select_texts(read_documents(spark, folder)),
        fit_corpus_toxicity_model(spark, folder),
    )
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", "predicted", size("clauses").alias("n_clauses")
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: Folder | None = None
) -> DataFrame:
    """Split and pack `documents`, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = split_into_pieces(
        documents, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def fit_corpus_toxicity_model(spark: SparkSession, folder: Folder) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, holding out a quarter of them."""
    return fit_toxicity(
        read_documents(spark, folder),
        read_labels(spark, folder).filter(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
