"""Rule-based quality filtering, with thresholds compiled into a single projection of built-in Spark functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.expressions import (
    WORD,
    index_range,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)


@dataclass(frozen=True)
class QualityRule:
    """The allowed range (inclusive) for a metric in `COUNT_METRICS` or `RATIO_METRICS`."""

    measure: str
    lowest: float = 0.0
    highest: float = float("inf")


COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

RULES = (
    QualityRule("mean_word_length", lowest=2.5, highest=12),
    QualityRule("symbols_per_word", highest=0.1),
    QualityRule("stop_word_share", lowest=0.05),
    QualityRule("capital_share", highest=0.4),
    QualityRule("dup_line_share", highest=0.5),
    QualityRule("bullet_line_share", highest=0.9),
    QualityRule("ellipsis_line_share", highest=0.3),
)

# The most frequent function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from have in is it not of on or that the this to was with
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

_MIN_WORDS = 50
_MAX_REPEATED_PERCENT = 50
_REPEAT_WINDOW = 3


def rate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNT_METRICS` columns, `base_failed`, `failed_rules` (rule names) and `kept` to each document.

    Regardless of `rules`, a text fails the base check if it has fewer than 50 words or more than half of its words
    are in repeated trigrams. It is kept if it passes the base check and every rule. Only lines containing a word are
    counted, and ratios with a zero denominator are 0, so null or empty text has all-zero counts and is not kept.
    Long text is not truncated. All rows are returned, including duplicates and rows with a null id. Existing columns
    with the same names as the added ones are overwritten.
    """
    if unknown_metrics := [
        rule.measure
        for rule in rules
        if rule.measure not in (*COUNT_METRICS, *RATIO_METRICS)
    ]:
        raise ValueError(f"no such measure: {', '.join(unknown_metrics)}")

    def apply_rules(counts: Column) -> Column:
        too_repetitive = (
            100 * counts["n_repeat_words"] > _MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < _MIN_WORDS) | too_repetitive
        violations = [
            when(
                ~_compute_metric(counts, rule).between(rule.lowest, rule.highest),
                rule.measure,
            )
            for rule in rules
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        is_kept = ~base_failed & (size(failed_rules) == 0)
        return struct(
            *(counts[name] for name in COUNT_METRICS),
            base_failed,
            failed_rules,
            is_kept,
        )

    text = text_or_empty()
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts_struct = evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            lines_with_words,
            lambda lines: _compute_counts(text, words, lines, stop_words),
        ),
    )
    return with_struct_fields(
        documents,
        evaluate_once(counts_struct, apply_rules),
        [*COUNT_METRICS, "base_failed", "failed_rules", "kept"],
    )


def _compute_metric(counts: Column, rule: QualityRule) -> Column:
    if rule.measure in COUNT_METRICS:
        return counts[rule.measure]
    numerator, denominator = RATIO_METRICS[rule.measure]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in COUNT_METRICS))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The n-grams are sorted so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        content = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(content.alias("content"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(i: Column) -> Column:
            return sequence(ngrams[i]["start"], ngrams[i]["start"] + _REPEAT_WINDOW - 1)

        duplicate_indices = F.filter(
            index_range(size(ngrams) - 1),
            lambda i: ngrams[i]["content"] == ngrams[i + 1]["content"],
        )
        covered_positions = transform(
            duplicate_indices,
            lambda i: concat(get_word_positions(i), get_word_positions(i + 1)),
        )
        return size(array_distinct(flatten(covered_positions)))

    return evaluate_once(
        sort_array(
            transform(index_range(size(words) - _REPEAT_WINDOW + 1), build_ngram)
        ),
        count_covered_words,
    )
