"""Naive pure-Python reference implementations used to verify the operators' results."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def jaccard_groups(
    texts: dict[int, str | None],
    shingle_words: int = 5,
    threshold: Fraction = Fraction(4, 5),
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) for each document, using an all-pairs comparison."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_LOWER))
        shingles[doc_id] = (
            set(sliding_windows(tokens, min(shingle_words, len(tokens))))
            if tokens
            else set()
        )
    neighbors = defaultdict(set)
    for left_id, left in shingles.items():
        for right_id, right in shingles.items():
            if (
                left_id < right_id
                and (overlap := len(left & right))
                and overlap >= threshold * (len(left) + len(right) - overlap)
            ):
                neighbors[left_id].add(right_id)
                neighbors[right_id].add(left_id)
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(shingles)
    ]


def remove_repeated_words(
    texts: dict[int, str | None], window_size: int = 20
) -> dict[int, list[str]]:
    """Return each document's words, excluding those covered by a repeat of an earlier window."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start, window in enumerate(sliding_windows(tokens, window_size)):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_words[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return remaining_words


def text_counts(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(tokens, 3))
    repeat_starts = [
        start
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def formatted_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each valid email address, IP address, card number and phone number."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
