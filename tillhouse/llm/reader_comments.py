"""Detect reader comments in HTML containers that have no identifying name.

Each container is classified independently, using the heading above it, its byline and its position relative to the
article. Detecting a comment does not affect the content that follows it.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

from tillhouse.llm.markup import Line

# Patterns for thread headings and comment bylines in English, German, French and Spanish.
_THREAD_HEADING = re.compile(
    r"(?:(?P<count>[0-9]{1,9}) )?(?:reader |user )?"
    r"(?:(?P<comments>comments?|kommentare?|commentaires?|comentarios?)|responses?|replies)"
    r"(?: \((?P<count_after>[0-9]{1,9})\))?:?",
    re.IGNORECASE,
)
_SIGNATURE = re.compile(
    r"\b(?:says|wrote|replied|commented|sagt|schrieb|dit|a écrit|dice|escribió) ?:?$"
    r"|\b[0-9]+ \w+ ago$|^posted by |^(?:reply|antworten|répondre|responder)$",
    re.IGNORECASE,
)
_NAME_AND_DATE = re.compile(
    r"@?[^\W\d][\w'’-]*(?: [^\W\d][\w'’-]*)?(?:(?:,| on| [·|–-]) .*[0-9].*)?"
)
_STATUS_CODES = range(100, 600)


class CommentFinder:
    """Find the indices of comment lines in `lines`. Body text has at least `paragraph_chars` characters per line."""

    def __init__(self, lines: list[Line], paragraph_chars: int) -> None:
        self._lines = lines
        self._paragraph_chars = paragraph_chars

    def in_threads(self) -> Iterator[int]:
        """Yield the line indices of thread headings, such as "3 comments", and of the entries below them.

        A comment count above the article title, or directly below it, does not start a thread.
        """
        lines = self._lines
        title_idx = max(
            (idx for idx, line in enumerate(lines) if line.place.block == "h1"),
            default=-1,
        )
        for idx in range(title_idx + 2, len(lines) - 1):
            starts_section = (
                lines[idx].is_heading
                and lines[idx + 1].shared_depth >= lines[idx].shared_depth
            )
            if starts_section and (
                heading_match := _THREAD_HEADING.fullmatch(lines[idx].text)
            ):
                for entry in self._entries_below(idx, heading_match):
                    yield from (idx, *entry)

    def beside(self, opening: range, max_window_weight: int) -> Iterator[int]:
        """Yield the line indices of comments outside the article's `opening` section.

        A container is a comment if it starts with a signature or name and is adjacent to another such container, or
        if it starts with a signature and is not under a heading. A paragraph in its own container, not under a
        heading and before or after all other body text, is a comment only if its length exceeds `max_window_weight`,
        the weight of the densest window in `opening`.
        """
        lines = self._lines
        under_heading = self._under_subheadings(opening)
        outside_regions = (range(opening.start), range(opening.stop, len(lines)))
        entries = [
            entry
            for region in outside_regions
            for entry in self._boxes_with_byline(region, under_heading)
        ]
        starts = {entry.start for entry in entries}
        stops = {entry.stop for entry in entries}
        for entry in entries:
            if (
                entry.start in stops
                or entry.stop in starts
                or (
                    self._is_signature(entry.start) and entry.start not in under_heading
                )
            ):
                yield from entry

        body_indices = [idx for idx in range(len(lines)) if self._is_running(idx)]
        isolated = {
            idx for idx in body_indices if self._is_boxed_alone(idx)
        } - under_heading
        if any(idx in opening and idx not in isolated for idx in body_indices):
            main_body = [
                idx for idx in body_indices if idx in opening or idx not in isolated
            ]
            yield from (
                idx
                for idx in isolated
                if not main_body[0] <= idx <= main_body[-1]
                and lines[idx].plain_chars > max_window_weight
            )

    def _entries_below(self, idx: int, heading_match: re.Match) -> Iterator[range]:
        """Yield a section's containers that its heading counts or that have a byline, stopping at other body text."""
        lines = self._lines
        heading = self._lines[idx].place
        below = range(idx + 1, self._ends[idx + 1])
        stop = next(
            (
                i
                for i in below
                if lines[i].is_heading and lines[i].place.block <= heading.block
            ),
            below.stop,
        )
        starts = [
            i
            for i in range(idx + 1, stop)
            if lines[i].shared_depth == lines[idx + 1].shared_depth
        ]
        n_remaining = self._announced(range(idx, stop), heading_match)
        for entry in (range(*bounds) for bounds in pairwise([*starts, stop])):
            container_ids = {lines[i].place.inner_box for i in entry}
            has_name = (
                heading_match["comments"]
                and self._is_name(entry[0])
                and not self._has_code(entry)
            )
            has_signature = len(entry) > 1 and (
                self._is_signature(entry[0]) or self._is_signature(entry[-1])
            )
            if min(container_ids) > heading.number and (
                n_remaining > 0 or has_signature or (has_name and len(entry) > 1)
            ):
                n_remaining -= len(
                    {lines[i].place.inner_box for i in entry if self._is_prose(i)}
                )
                yield entry
            elif any(map(self._is_running, entry)):
                return

    def _announced(self, section: range, heading_match: re.Match) -> int:
        """Return how many containers the heading of `section` marks as comments, even if they have no byline."""
        if not heading_match["comments"]:
            # "Response", "200 response" and "Responses (2)" are also section headings in API documentation.
            count = int(heading_match["count"] or 0)
            return 0 if count in _STATUS_CODES or self._has_code(section) else count
        if count := heading_match["count"] or heading_match["count_after"]:
            return int(count)
        if self._is_name(section.start + 1) or self._is_signature(section.start + 1):
            return 0
        previous, heading = (
            self._lines[idx].place for idx in (section.start - 1, section.start)
        )
        is_last = (
            section.stop == len(self._lines) or not self._lines[section.stop].is_heading
        )
        is_separate = (
            heading.box > previous.number
            or len({self._lines[idx].place.inner_box for idx in section[1:]}) > 1
        )
        return (
            len(section)
            if is_last
            and is_separate
            and not heading.article
            and not self._has_code(section)
            else 0
        )

    def _boxes_with_byline(
        self, region: range, under_heading: set[int]
    ) -> Iterator[range]:
        """Yield elements that contain no heading and start with a signature or, outside `under_heading`, a name."""
        lines, scanned_until = self._lines, 0
        for idx in region[:-1]:
            starts_element = (
                idx >= scanned_until
                and lines[idx].shared_depth < lines[idx + 1].shared_depth
            )
            if starts_element and (
                self._is_signature(idx)
                or (self._is_name(idx) and idx not in under_heading)
            ):
                entry = range(idx, scanned_until := self._ends[idx + 1])
                if any(map(self._is_prose, entry[1:])) and not any(
                    lines[i].is_heading for i in entry
                ):
                    yield entry

    def _under_subheadings(self, opening: range) -> set[int]:
        """Return the indices of lines after `opening` in any element that a heading shares with its next line."""
        under_heading = set()
        for idx in range(opening.stop - 1, len(self._lines) - 1):
            if self._lines[idx].is_heading and idx + 1 not in under_heading:
                under_heading.update(range(idx, self._ends[idx + 1]))
        return under_heading

    @cached_property
    def _ends(self) -> list[int]:
        """For each line, the exclusive end index of its lowest common ancestor with the previous line."""
        ends = [len(self._lines)] * len(self._lines)
        stack = []
        for idx, line in enumerate(self._lines):
            while stack and self._lines[stack[-1]].shared_depth > line.shared_depth:
                ends[stack.pop()] = idx
            stack.append(idx)
        return ends

    def _is_running(self, idx: int) -> bool:
        return self._lines[idx].plain_chars >= self._paragraph_chars

    def _is_prose(self, idx: int) -> bool:
        return self._lines[idx].place.block == "p" or self._is_running(idx)

    def _is_signature(self, idx: int) -> bool:
        return not self._is_running(idx) and bool(
            _SIGNATURE.search(self._lines[idx].text)
        )

    def _is_name(self, idx: int) -> bool:
        line = self._lines[idx]
        is_label = line.place.block in ("div", "p") and not self._is_running(idx)
        return (
            is_label
            and line.shared_depth < line.place.box_depth
            and bool(_NAME_AND_DATE.fullmatch(line.text))
        )

    def _is_boxed_alone(self, idx: int) -> bool:
        place = self._lines[idx].place
        return place.block == "p" and all(
            line.shared_depth < place.box_depth for line in self._lines[idx : idx + 2]
        )

    def _has_code(self, line_range: range) -> bool:
        return any(self._lines[idx].place.in_code for idx in line_range)
