import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that writes column values across up to three Parquet files and reads them as a DataFrame."""

    def create_table(**columns: pa.Array | list):
        folder = tmp_path_factory.mktemp("table")
        arrow_table = pa.table(columns)
        for part in range(3):
            pq.write_table(
                arrow_table.take(
                    pa.array(range(part, len(arrow_table), 3), pa.int64())
                ),
                folder / f"{part}.parquet",
            )
        return spark.read.parquet(str(folder))

    return create_table


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from an id-to-text dict or a list (ids start at 0)."""

    def create_documents(texts: dict[int, str | None] | list[str | None]):
        texts_by_id = texts if isinstance(texts, dict) else dict(enumerate(texts))
        return table(
            doc_id=pa.array(texts_by_id.keys(), pa.int64()),
            text=pa.array(texts_by_id.values(), pa.string()),
        )

    return create_documents


@pytest.fixture(scope="session")
def small_corpus(samples):
    return samples / "sf0.001"


@pytest.fixture(scope="session")
def small_texts(small_corpus) -> dict[int, str]:
    arrow_table = pq.read_table(small_corpus / "documents.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


@pytest.fixture
def prose():
    """Return a function that generates synthetic words, with enough stop words to resemble natural language."""
    rng = random.Random(11)

    def generate_words(count: int) -> list[str]:
        random_words = (
            "".join(rng.choices("bfgklmnprv", k=2) + rng.choices("aeiou", k=3))
            for _ in range(count)
        )
        return [
            rng.choice(["the", "of", "and"]) if i % 4 == 0 else word
            for i, word in enumerate(random_words)
        ]

    return generate_words
