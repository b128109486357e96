"""License detection by canonical digest: normalize a text, hash it, and join to the digests of known licenses.

Matching is exact after normalization, so a license with one changed word does not match the original.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.known_licenses import iter_known_wordings
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.storage import materialize

LICENSE_CATEGORIES = ("permissive", "copyleft", "restricted")
"""License categories, ordered from least to most restrictive."""

# Maps equivalent spellings in license text (with spaces removed) to their canonical form.
_SPELLING_VARIANTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "whilst": "while",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\v(©]*+"
_COPYRIGHT = r"(?:copyright:?\h*+(?:\(c\)|©|[0-9<\[])|©|\(c\)\h*+[0-9]).*+(?:\W{1,80}+all rights reserved)?"
_LIST_NUMBER = r"\(?(?:[0-9]{1,2}|[a-z])[.)]\h"
_VERSION_MARK = r"v(?:ersion|\.)?\s*+(?=[0-9])|\.0(?<=[0-9]\.0)(?![0-9])"


def normalize_license_text(text: Column) -> Column:
    """Lowercase `text` and reduce it to a canonical form.

    Removes copyright lines, list numbers, version markers, punctuation and whitespace, and standardizes spellings.
    """
    text = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_NUMBER})", ""
    )
    text = regexp_replace(text, rf"{_VERSION_MARK}|[^\p{{L}}\p{{N}}&]", "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def build_license_digests(
    spark: SparkSession, known: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table of `digest`, `license` and `terms` from the `known` wordings (`license`, `terms`, `text`).

    Defaults to the built-in wordings. If several licenses share a wording, the first by name is kept. Wordings that
    are empty after normalization are ignored.
    """
    if known is None:
        known = spark.createDataFrame(
            pa.table(
                list(zip(*iter_known_wordings())), names=["license", "terms", "text"]
            )
        )
    normalized_df = known.withColumn(
        "text", normalize_license_text(text_or_empty())
    ).filter("text <> ''")
    deduplicated_df = normalized_df.groupBy(sha2("text", 256).alias("digest")).agg(
        F.min(struct("license", "terms")).alias("first")
    )
    return materialize(deduplicated_df.select("digest", "first.*"))


def find_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return one row per known wording found in a document: `doc_id`, `license`, `terms`, `wording` and `scope`.

    The full `text` is looked up, as is each complete `paragraph` and `line`, to detect file headers and notices.
    A wording is reported once per input row that contains it, at its widest scope. Null and empty texts never match.
    """
    text = text_or_empty()
    paragraphs = split(text, r"\n\h*+\r?\n")
    lines = split(text, "\n")
    segments_df = documents.select(
        "doc_id", posexplode(array_distinct(concat(array(text), paragraphs, lines)))
    )
    scope = (
        when(col("pos") == 0, "text")
        .when(col("col").contains("\n"), "paragraph")
        .otherwise("line")
    )
    # Wrap the digest in a generator so that it is not recomputed for the join's null check.
    hashed_df = segments_df.withColumn(
        "digest", explode(array(sha2(normalize_license_text(col("col")), 256)))
    )
    matched_df = join_lookup(
        hashed_df, build_license_digests(documents.sparkSession, known), "digest"
    )
    return matched_df.select(
        "doc_id", "license", "terms", col("col").alias("wording"), scope.alias("scope")
    )


def summarize_licenses(
    documents: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return the sorted `licenses`, strictest `terms` (or null) and an `is_license_text` flag for each `doc_id`.

    If the full text matches a license, line and paragraph matches are ignored. Rows with the same id are treated as
    one document, as are all rows with a null id. Null or empty texts have no licenses, long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    licenses_df = find_licenses(documents, known).unionByName(
        documents.select("doc_id"), allowMissingColumns=True
    )
    strictness = array_position(lit(list(LICENSE_CATEGORIES)), col("terms")).alias(
        "strictness"
    )
    match = struct(strictness, "terms", "license", expr("scope = 'text' AS is_whole"))
    matches_df = licenses_df.groupBy("doc_id").agg(
        collect_set(when(col("scope").isNotNull(), match)).alias("matches")
    )
    is_license_text = exists("matches", lambda m: m.is_whole)
    effective_matches = F.filter("matches", lambda m: m.is_whole == is_license_text)
    return matches_df.select(
        "doc_id",
        sort_array(array_distinct(effective_matches.license)).alias("licenses"),
        array_max(effective_matches).terms.alias("terms"),
        is_license_text.alias("is_license_text"),
    )
