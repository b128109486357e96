"""Edge case tests for every operator: nulls, duplicate rows, very long text, column name conflicts and empty input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tillhouse.llm.bpe import decode_ids, encode_texts, resolve_tokenizer_path
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.licenses import summarize_licenses
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.packing import split_into_pieces, pack_pieces
from tillhouse.llm.pii import find_personal_data, redact
from tillhouse.llm.quality import rate_quality
from tillhouse.llm.queries import BYTE_VOCABULARY
from tillhouse.llm.substrings import remove_repeats
from tillhouse.llm.syncmers import with_fingerprint
from tillhouse.llm.toxicity import score_toxicity

LONG_TEXT = " ".join(f"wörd{n}" for n in range(60_000))
ROWS = [
    (1, None),
    (2, ""),
    (3, "same"),
    (3, "same"),
    (4, "lesser"),
    (4, "the greater"),
    (None, "no id"),
    (5, LONG_TEXT),
]
ALL_DOC_IDS = [doc_id for doc_id, _ in ROWS]
DISTINCT_DOC_IDS = [1, 2, 3, 4, 5]
CONFLICTING_COLUMNS = [
    "n_words",
    "KEPT",
    "spans",
    "_row",
    "ids",
    "score",
    "fingerprint",
    "matches",
    "digest",
    "col",
    "a.b",
]


def round_trip(rows):
    return decode_ids(
        encode_texts(rows, resolve_tokenizer_path(BYTE_VOCABULARY)),
        resolve_tokenizer_path(BYTE_VOCABULARY),
    )


def first_pieces(rows):
    return pack_pieces(
        split_into_pieces(rows, resolve_tokenizer_path(BYTE_VOCABULARY))
    ).where("piece = 0")


# Name -> (operator, expected doc ids, column expression, expected value for null text, expected value for long text).
OPERATORS = {
    "quality": (rate_quality, ALL_DOC_IDS, "n_words", 0, 60_000),
    "personal data": (
        lambda rows: redact(find_personal_data(rows)),
        ALL_DOC_IDS,
        "text",
        None,
        LONG_TEXT,
    ),
    "encoding": (round_trip, ALL_DOC_IDS, "decoded", "", LONG_TEXT),
    "near duplicates": (
        drop_near_duplicates,
        DISTINCT_DOC_IDS,
        "text",
        None,
        LONG_TEXT,
    ),
    "repeats": (remove_repeats, DISTINCT_DOC_IDS, "n_words", 0, 60_000),
    "fingerprints": (
        with_fingerprint,
        ALL_DOC_IDS,
        "contains(fingerprint, ' ')",
        False,
        True,
    ),
    "packing": (first_pieces, DISTINCT_DOC_IDS, "length = 1", True, False),
    "licences": (summarize_licenses, [*DISTINCT_DOC_IDS, None], "licenses", [], []),
    "main text": (
        lambda rows: extract_main_text(rows.withColumn("html", rows.text)),
        ALL_DOC_IDS,
        "text",
        "",
        LONG_TEXT,
    ),
    "toxicity": (score_toxicity, ALL_DOC_IDS, "predicted", 0, 0),
}


@pytest.fixture(scope="module")
def odd(table):
    extra_columns = {name: ["theirs", None] * 4 for name in CONFLICTING_COLUMNS}
    tags = pa.array([[("key", 1)]] * 8, pa.map_(pa.string(), pa.int64()))
    return table(
        doc_id=ALL_DOC_IDS, text=[text for _, text in ROWS], tags=tags, **extra_columns
    )


@pytest.fixture(scope="module")
def outcomes(request, odd, documents):
    def run_on_edge_cases_and_empty_input(name: str) -> list[list]:
        operator, _, column_expr, *_ = OPERATORS[name]
        return [
            operator(df).selectExpr("doc_id", column_expr, "*").collect()
            for df in (odd, documents([]))
        ]

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_odd_rows"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_on_edge_cases_and_empty_input, name)
            for name in selected
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(outcomes, name):
    _, expected_ids, _, expected_for_null, expected_for_long = OPERATORS[name]
    rows, empty_input_result = outcomes[name].result()
    assert sorted((row[0] for row in rows), key=str) == sorted(expected_ids, key=str)
    assert {row[0]: row[1] for row in rows if row[0] in (1, 5)} == {
        1: expected_for_null,
        5: expected_for_long,
    }
    assert empty_input_result == []


def test_duplicate_ids_keep_max_text_and_preserve_other_columns(odd):
    [row] = (
        remove_repeats(odd.fillna("theirs", ["matches"])).where("doc_id = 4").collect()
    )
    assert (row.text, row.matches, row.tags, row.n_words) == (
        "the greater",
        "theirs",
        {"key": 1},
        2,
    )


@pytest.mark.parametrize("name", ["quality", "personal data", "fingerprints"])
def test_native_operators_avoid_python_udfs_and_text_shuffles(documents, capsys, name):
    OPERATORS[name][0](documents(["a text"])).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hashpartitioning", capsys.readouterr().out
    )
