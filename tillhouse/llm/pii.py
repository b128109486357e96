"""Finding personal data by bootstrapping, with Spark's own functions only.

Entities of a known format are the seeds. The words next to them, such as "write to _", become patterns. Patterns and
the identifier-like instances they occur with form a graph, on which confidence is passed back and forth: a pattern is
as good as its instances, and the instances of a good pattern are trusted in turn, until the scores settle. That
finds identifiers of formats nobody listed, such as handles and account numbers.

After Agichtein and Gravano, "Snowball: extracting relations from large plain-text collections" (2000).
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    forall,
    format_string,
    get,
    inline_outer,
    left,
    length,
    lit,
    lower,
    md5,
    product,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
)

from tillhouse.llm.expressions import (
    evaluate_once,
    extract_matches,
    text_or_empty,
    with_struct_fields,
)
from tillhouse.llm.spans import find_match_spans, replace_spans
from tillhouse.operators.joins import fits_broadcast, join_lookup
from tillhouse.sources.storage import Scratch, materialize

DISCOVERED_KIND = "identifier"

# Regexes for the known formats. The possessive quantifiers and lookbehinds do not change what matches; they prevent
# quadratic run time and stack overflows on very long words or digit runs.
PII_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Candidate identifiers: digit groups, or a token containing a digit, an at sign or an underscore.
_TOKEN_PART = r"[\p{L}0-9._%+@/-]"
_DIGIT_GROUPS = r"\+?[0-9]++(?:\x20\(?[0-9]++\)?(?:-[0-9]++)*+){1,7}(?![\p{L}@_])"
_INSTANCE = rf"(?<!{_TOKEN_PART})(?:{_DIGIT_GROUPS}|(?=[\p{{L}}.%+/-]*+[0-9@_]){_TOKEN_PART}*[\p{{L}}0-9])"
_MIN_INSTANCE_LENGTH = 5
_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_CHARS = 80
_CONVERGENCE_TOLERANCE = 0.01
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class PatternThresholds:
    """Minimum scores a pattern must reach before its instances are trusted.

    `support` is the number of distinct trusted instances. `confidence` is their summed confidence divided by (total
    instances + 1). `specificity` is the fraction of the pattern phrase's occurrences that are adjacent to an
    instance, which filters out generic words such as "the".
    """

    support: int = 3
    confidence: float = 0.5
    specificity: float = 0.05


def find_personal_data(
    documents: DataFrame,
    seeds: Collection[str] = (),
    thresholds: PatternThresholds = PatternThresholds(),
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` (exclusive) of each entity, in code points.

    `PII_FORMATS` matches come first, in definition order, followed by identifiers discovered by patterns or listed
    in `seeds`, wherever they occur in the corpus. Spans are sorted by position within each kind, and kinds may
    overlap. Null or empty text has no spans, and long text is not truncated. All rows are returned, including
    duplicates and rows with a null id. Duplicates do not increase a pattern's support, because only distinct
    instances are counted. An existing `spans` column is overwritten.
    """
    keyed_documents = documents.withColumn(
        "_row", unhex(md5(concat_ws(":", "doc_id", text_or_empty())))
    )
    with Scratch() as scratch:
        mentions = scratch.store(_extract_mentions(keyed_documents, seeds))
        _, trusted_instances = _bootstrap_patterns(
            mentions, documents, thresholds, scratch
        )
        span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discovered_spans = materialize(
            join_lookup(
                mentions.filter("NOT formatted"),
                trusted_instances.select("value"),
                "value",
            )
            .groupBy("_row")
            .agg(sort_array(collect_set(span)).alias("_discovered"))
        )
    spans = concat(
        find_format_spans(text_or_empty()),
        coalesce("_discovered", array().cast(_SPANS_TYPE)),
    )
    joined = join_lookup(
        keyed_documents.drop("_discovered"), discovered_spans, "_row", "left"
    )
    return with_struct_fields(joined, struct(spans), ["spans"]).drop(
        "_row", "_discovered"
    )


def learn_patterns(
    documents: DataFrame,
    seeds: Collection[str] = (),
    thresholds: PatternThresholds = PatternThresholds(),
) -> DataFrame:
    """Return each `pattern` used by `find_personal_data`, with its `support` and `confidence`, for review."""
    with Scratch() as scratch:
        mentions = scratch.store(
            _extract_mentions(documents.withColumn("_row", lit(0)), seeds)
        )
        return materialize(
            _bootstrap_patterns(mentions, documents, thresholds, scratch)[0]
        )


def redact(documents: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with its kind, such as [EMAIL]. Text without spans is unchanged."""
    redacted_text = replace_spans(
        col("text"), col("spans"), lambda span: format_string("[%S]", span["kind"])
    )
    return with_struct_fields(documents, struct(redacted_text), ["text"])


def find_format_spans(text: Column) -> Column:
    """Return the spans of the leftmost matches of each regex in `PII_FORMATS`, excluding any that fail validation."""

    def find_valid_spans(kind: str, pattern: str) -> Column:
        prefiltered_text = when(
            text.rlike("@" if kind == "email" else "[0-9]"), text
        ).otherwise("")
        valid_matches = F.filter(
            find_match_spans(prefiltered_text, pattern),
            lambda match: _is_valid(kind, match["value"]),
        )
        return transform(
            valid_matches, lambda match: struct(lit(kind), match["start"], match["end"])
        ).cast(_SPANS_TYPE)

    return concat(
        *(find_valid_spans(kind, pattern) for kind, pattern in PII_FORMATS.items())
    )


def _is_valid(kind: str, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    checks = {
        "email": lit(True),
        "ip": forall(
            split(value, r"\."),
            lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
        ),
        "card": length(digits).between(16, 19) & (_luhn_sum(digits) % 10 == 0),
        "phone": length(digits).between(8, 15),
    }
    return checks[kind]


def _luhn_sum(digits: Column) -> Column:
    weighted_digits = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return aggregate(
        weighted_digits,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )


def _extract_mentions(keyed_documents: DataFrame, seeds: Collection[str]) -> DataFrame:
    """Return each instance occurrence with its patterns: the previous word, the previous two, and the next two."""
    text = text_or_empty()
    prefiltered_text = when(text.rlike("[0-9@_]"), text).otherwise("")
    matches = keyed_documents.select(
        "_row", inline_outer(find_match_spans(prefiltered_text, _INSTANCE))
    )
    mentions = matches.filter(length("value") >= _MIN_INSTANCE_LENGTH).withColumns(
        {
            "before": _extract_context_words(
                substring_index(right("before", lit(_CONTEXT_CHARS)), "\n", -1)
            ),
            "after": _extract_context_words(
                substring_index(left("after", lit(_CONTEXT_CHARS)), "\n", 1)
            ),
            "formatted": size(find_format_spans(col("value"))) > 0,
        }
    )
    patterns = expr("""array_compact(array(
            try_element_at(before, -1) || ' _',
            try_element_at(before, -2) || ' ' || try_element_at(before, -1) || ' _',
            '_ ' || try_element_at(after, 1) || ' ' || try_element_at(after, 2)))""")
    is_seed = (col("formatted") | col("value").isin(list(seeds))).alias("seed")
    return mentions.select(
        "_row",
        "start",
        "end",
        "value",
        "formatted",
        is_seed,
        patterns.alias("patterns"),
    )


def _extract_context_words(text: Column) -> Column:
    return extract_matches(lower(text), _CONTEXT_WORD)


def _bootstrap_patterns(
    mentions: DataFrame,
    documents: DataFrame,
    thresholds: PatternThresholds,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence until convergence, and return the accepted patterns and trusted instances.

    The loop converges because confidence never decreases and is bounded by 1.
    """
    graph = scratch.store(
        _build_pattern_graph(mentions, documents, thresholds, scratch)
    )
    seeds = scratch.store(
        mentions.filter("seed")
        .select("value")
        .distinct()
        .withColumn("confidence", lit(1.0))
    )
    trusted_instances = seeds
    num_accepted = 0
    avg_confidence = 0.0
    while True:
        patterns = scratch.store(
            join_lookup(graph, trusted_instances, "value", "left")
            .groupBy("pattern")
            .agg(
                expr("count(confidence) AS support"),
                expr("sum(confidence) / (count(*) + 1) AS confidence"),
            )
            .filter(
                (col("support") >= thresholds.support)
                & (col("confidence") >= thresholds.confidence)
            )
        )
        prev_num_accepted = num_accepted
        prev_avg_confidence = avg_confidence
        num_accepted, avg_confidence = patterns.agg(
            count("*"), expr("coalesce(avg(confidence), 0)")
        ).first()
        if (
            num_accepted == prev_num_accepted
            and avg_confidence - prev_avg_confidence < _CONVERGENCE_TOLERANCE
        ):
            return patterns, trusted_instances
        instance_scores = (
            join_lookup(graph, patterns, "pattern")
            .select("value", "confidence")
            .unionByName(seeds)
        )
        noisy_or_confidence = 1 - product(1 - col("confidence"))
        trusted_instances = scratch.store(
            instance_scores.groupBy("value").agg(
                noisy_or_confidence.alias("confidence")
            )
        )


def _build_pattern_graph(
    mentions: DataFrame,
    documents: DataFrame,
    thresholds: PatternThresholds,
    scratch: Scratch,
) -> DataFrame:
    """Return the (`pattern`, `value`) edges for patterns with enough instances and sufficient specificity."""
    pairs = mentions.select(explode("patterns").alias("pattern"), "value")
    edges = scratch.store(pairs.groupBy("pattern", "value").count())
    candidate_patterns = scratch.store(
        edges.groupBy("pattern")
        .agg(count("*").alias("instances"), F.sum("count").alias("mentions"))
        .filter(col("instances") >= thresholds.support)
        .withColumn("phrase", btrim("pattern", lit("_ ")))
    )
    if candidate_patterns.isEmpty():
        return edges.select("pattern", "value").limit(0)
    specific_patterns = (
        candidate_patterns.join(
            _count_phrases(documents, candidate_patterns.select("phrase")), "phrase"
        )
        .filter(col("mentions") >= thresholds.specificity * col("count"))
        .select("pattern")
    )
    return join_lookup(edges, scratch.store(specific_patterns), "pattern").select(
        "pattern", "value"
    )


def _count_phrases(documents: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus-wide occurrences of each unigram or bigram in `target_phrases`."""

    def build_ngrams(words: Column) -> Column:
        return concat(
            words,
            transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1))),
        )

    phrases = documents.select(
        explode_outer(
            evaluate_once(_extract_context_words(text_or_empty()), build_ngrams)
        ).alias("phrase")
    )
    if fits_broadcast(target_phrases):
        phrases = phrases.join(broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()
