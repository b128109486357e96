"""Tests for license detection and the limits of its text normalization. Copyright holders are fictional."""

import textwrap

from tests.compare import collect_rows
from tillhouse.llm.known_licenses import LICENSE_TEXTS
from tillhouse.llm.licenses import find_licenses, summarize_licenses
from tillhouse.llm.queries import license_scan


def test_detects_license_regardless_of_formatting(documents):
    def format_as_comment(text: str) -> str:
        lines = (
            line
            for paragraph in text.split("\n\n")
            for line in textwrap.wrap(" ".join(paragraph.split()), 47)
        )
        return (
            "/*\r\n * Copyright (C) 2019-2024 Example Ltd.\r\n * All rights reserved.\r\n * "
            + "\r\n * ".join(lines)
        )

    def vary_spelling(text: str) -> str:
        british_text = text.upper().replace("LICENSE", "LICENCE")
        return "© Ann Example\n\n" + british_text.replace(" AND ", " & ").replace(
            "1. ", "- "
        )

    cases = [
        (name, formatter(text))
        for name, text in LICENSE_TEXTS.items()
        for formatter in (str, format_as_comment, vary_spelling)
    ]
    result_df = summarize_licenses(documents([text for _, text in cases])).select(
        "doc_id", "licenses", "is_license_text"
    )
    assert sorted(collect_rows(result_df)) == [
        (doc_id, [name], True) for doc_id, (name, _) in enumerate(cases)
    ]


def test_detects_notices_and_headers_but_not_near_misses(documents):
    texts = [
        "Intro\n# SPDX-License-Identifier: GPL-2.0-only\nThis project is licenced under the Apache License v2.",
        "Licensed under CC BY-NC 4.0.\nReleased under the MIT License.\nReleased under the MIT License.",
        LICENSE_TEXTS["MPL-2.0"] + "\n\nprint('hello')",
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        "This work is not licensed under the MIT License.",
        "Licensed under the GNU General Public License, version 30",
        "Copyright 2020 Example Ltd.",
        "©\n" * 100_000 + "\r" * 200_000,
    ]
    assert sorted(collect_rows(summarize_licenses(documents(texts)))) == [
        (0, ["Apache-2.0", "GPL-2.0"], "copyleft", False),
        (1, ["CC-BY-NC-4.0", "MIT"], "restricted", False),
        (2, ["MPL-2.0"], "copyleft", False),
        *((doc_id, [], None, False) for doc_id in range(3, 8)),
    ]


def test_detects_custom_licenses(documents, table):
    license_texts = ["Staff only!", "STAFF ONLY", None]
    licenses_df = table(
        license=["House-2", "House-1", "Blank"],
        terms=["restricted"] * 3,
        text=license_texts,
    )
    result_df = find_licenses(
        documents(["Memo\nStaff only.", "...", None]), licenses_df
    )
    assert collect_rows(result_df) == [
        (0, "House-1", "restricted", "Staff only.", "line")
    ]


def test_detects_licenses_in_sample_corpus(spark, small_corpus, small_texts):
    actual_ids = {
        doc_id
        for doc_id, licenses, *_ in collect_rows(license_scan(spark, small_corpus))
        if licenses
    }
    expected_ids = {
        doc_id
        for doc_id, text in small_texts.items()
        if "ed under " in text or "All rights reserved." in text
    }
    assert expected_ids and actual_ids == expected_ids
