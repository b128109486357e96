"""Stage-by-stage pipeline tests on a handcrafted corpus. The email address and abusive text are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import collect_rows
from tillhouse.llm.tables import read_documents
from tillhouse.sources.storage import materialize

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def text_length(text: str | None) -> int | None:
    return None if text is None else len(text)


def write_corpus(folder, rows: list[tuple]):
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": text_length(text),
            "score": "theirs",
        }
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(LABELS_SCHEMA.empty_table(), folder / "labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, prose):
    clean_text, passage, unique_text = (" ".join(prose(size)) for size in (200, 60, 90))
    texts = {
        1: f"{clean_text} You stupid idiot! I will hurt you.",
        2: clean_text,
        3: f"{clean_text} Again.",
        4: passage,
        5: f"{unique_text} {passage}",
        6: "Write to ann@mail.example soon.",
        7: None,
        8: "",
    }
    folder = write_corpus(tmp_path, [*texts.items(), (2, clean_text), (None, "no id")])
    docs = read_documents(spark, folder)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == DOCUMENTS_SCHEMA.names
        stage_outputs[name] = dict(collect_rows(docs.select("doc_id", "text")))

    del texts[1]
    assert stage_outputs["toxicity"] == {**texts, None: "no id"}
    del texts[3]
    assert stage_outputs["ngram_jaccard_join"] == texts
    texts[5] = f"{unique_text} "
    assert stage_outputs["substring_dedup"] == texts
    texts[6] = "Write to [EMAIL] soon."
    assert sorted(collect_rows(docs)) == [
        (doc_id, text, text_length(text), "theirs") for doc_id, text in texts.items()
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted(collect_rows(packed_df.select("doc_id", "sequence_id"))) == [
        (doc_id, 0) for doc_id in texts
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.isEmpty()
