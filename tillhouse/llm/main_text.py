"""Extract the main text of web pages using line-block text density.

Once markup is stripped, an article is a run of dense lines surrounded by empty ones. Density is the sum of text lengths
over a sliding window of lines. The article starts where the density rises sharply and ends where it drops to zero.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.markup import Line, extract_lines
from tillhouse.llm.reader_comments import CommentFinder


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for line-block text extraction.

    `window` is the sliding window size in lines, `surge` is the density threshold as a fraction of the peak density,
    and `title_chars` is the minimum weight of a title. Paragraphs of at least `paragraph_chars` characters count as
    body text, which excludes bylines and dates.
    """

    window: int = 3
    surge: float = 0.6
    title_chars: int = 200
    paragraph_chars: int = 80


def extract_main_text(
    pages_df: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a `text` column with the article from each page's `html`, with entities decoded and whitespace collapsed.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed. The text
    is empty if the page is null, empty or only boilerplate. Malformed markup is parsed on a best-effort basis, and long
    pages are not truncated. All rows are returned, including duplicates, and an existing `text` column is replaced.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": [
                extract_article_text(html, config) for html in batch[0].to_pylist()
            ]
        }

    return with_computed_columns(
        pages_df, [text_or_empty("html").alias("html")], extract_batch, "text string"
    )


def extract_article_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    lines = extract_lines(html, config.paragraph_chars)
    lines = _drop_lines(
        lines, CommentFinder(lines, config.paragraph_chars).in_threads()
    )
    kernel = np.ones(config.window, np.int64)
    lead_peak = 0
    if lead := _find_article_lead(lines, config):
        # Base the threshold on the lead's peak density so that denser text elsewhere cannot displace the lead.
        _, weights = _lay_out_lines(lines[lead.start : lead.stop], config)
        lead_peak = np.convolve(weights, kernel, "valid").max()
        lines = _drop_lines(
            lines, CommentFinder(lines, config.paragraph_chars).beside(lead, lead_peak)
        )
    texts, weights = _lay_out_lines(lines, config)
    density = np.convolve(weights, kernel, "valid")
    if not density.any():
        return ""
    dense_idx = np.flatnonzero(density >= config.surge * (lead_peak or density.max()))
    gap_idx = np.flatnonzero(density == 0)
    # Start at the gap before the first dense window, to keep a short lead, and stop at the gap after the last one.
    start = gap_idx[gap_idx < dense_idx[0]][-1]
    stop = gap_idx[gap_idx > dense_idx[-1]][0]
    in_gap = np.convolve(density == 0, kernel) > 0
    return " ".join(texts[i] for i in range(start, stop) if not in_gap[i])


def _drop_lines(lines: list[Line], indices: Iterable[int]) -> list[Line]:
    dropped = set(indices)
    return [line for i, line in enumerate(lines) if i not in dropped]


def _find_article_lead(lines: list[Line], config: LineBlockConfig) -> range | None:
    """Return the line range of the smallest element containing the title and the next `config.window` body paragraphs.

    The article may extend beyond this range. Returns None if the page marks up its article explicitly, does not have
    exactly one title, or has too few body paragraphs after it.
    """
    title_indices = [i for i, line in enumerate(lines) if line.is_title]
    if len(title_indices) != 1 or lines[title_indices[0]].place.article:
        return None
    [title_idx] = title_indices
    after_title = range(title_idx + 1, len(lines))
    body_indices = [
        i
        for i in after_title
        if lines[i].place.block == "p"
        and lines[i].plain_chars >= config.paragraph_chars
    ]
    if len(body_indices) < config.window:
        return None
    depth = min(
        line.shared_depth
        for line in lines[title_idx + 1 : body_indices[config.window - 1] + 1]
    )
    start = next(
        (i for i in range(title_idx, 0, -1) if lines[i].shared_depth < depth), 0
    )
    return range(
        start,
        next((i for i in after_title if lines[i].shared_depth < depth), len(lines)),
    )


def _lay_out_lines(
    lines: list[Line], config: LineBlockConfig
) -> tuple[list[str], list[int]]:
    """Return each line's text and weight, padded with empty lines at both ends and wherever the container changes.

    No padding is inserted after a heading or around a container nested in body text. Link text has zero weight unless
    the page marks it up as part of the article.
    """
    last_idx_by_flow = {line.flow: i for i, line in enumerate(lines) if line.flow}
    texts, weights, contiguous_until = [], [], -1
    for i, line in enumerate(lines):
        needs_padding = i == 0 or (
            line.place.box != lines[i - 1].place.box and i > contiguous_until
        )
        weight = len(line.text) if line.place.article else line.plain_chars
        if weight and line.place.block == "h1":
            weight = max(weight, config.title_chars)
        texts += [""] * (needs_padding * config.window) + [line.text]
        weights += [0] * (needs_padding * config.window) + [weight]
        contiguous_until = max(
            contiguous_until, last_idx_by_flow.get(line.flow, -1), i + line.is_heading
        )
        if i and lines[i - 1].is_heading:
            contiguous_until = max(
                contiguous_until, last_idx_by_flow.get(line.place.inner_box, -1)
            )
    return texts + [""] * config.window, weights + [0] * config.window
