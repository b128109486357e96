"""Tests for the text report CLI."""

from tillhouse.llm.__main__ import main


def test_save_writes_full_report(spark, small_corpus, small_texts, tmp_path):
    main(["document_fingerprints", str(small_corpus), "--save", str(tmp_path / "out")])
    saved = dict(spark.read.parquet(str(tmp_path / "out")).collect())
    assert saved.keys() == small_texts.keys()
    assert len(
        {(small_texts[doc_id], fingerprint) for doc_id, fingerprint in saved.items()}
    ) == len(set(small_texts.values()))
