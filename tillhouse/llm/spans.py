"""Find and replace text spans with built-in Spark functions, in time that depends only on the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.expressions import evaluate_once, extract_matches, prefix_scan


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the matches of `pattern` as structs of `value`, `start`, `end`, `before` and `after`.

    `before` and `after` hold the surrounding text up to the adjacent matches. Offsets are 0-based code point indices,
    and `end` is exclusive. They are computed as cumulative sums of the match and gap lengths, because no built-in
    Spark function returns all match offsets.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            fields = {
                "value": matches[idx],
                "start": end - F.length(matches[idx]),
                "end": end,
            }
            fields |= {"before": gaps[idx], "after": gaps[idx + 1]}
            return struct(*(field.alias(name) for name, field in fields.items()))

        lengths = transform(
            matches, lambda value, idx: F.length(gaps[idx]) + F.length(value)
        )
        return transform(
            prefix_scan(lengths, lambda acc, length: acc + length), build_span
        )

    def locate_matches(matches: Column) -> Column:
        return evaluate_once(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return evaluate_once(extract_matches(text, pattern), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span)`. Overlapping spans merge and use the first replacement."""

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, idx: Column) -> Column:
            prev_end = coalesce(get(max_ends, idx - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        ends = prefix_scan(sorted_spans["end"], greatest)
        return evaluate_once(
            ends,
            lambda max_ends: evaluate_once(
                split(text, ""),
                lambda chars: rebuild_text(chars, sorted_spans, max_ends),
            ),
        )

    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    return when(
        size(spans) > 0,
        evaluate_once(sort_array(keyed_spans)["span"], replace_sorted_spans),
    ).otherwise(text)
