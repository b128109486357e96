"""Comparing a job's rows with those that DuckDB finds in the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

import tillhouse
from tests.tables import TABLES

SQL_QUERIES = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(tillhouse.__file__).parent.glob("*/sql/*.sql"))
}

_TYPE_ALIASES = {
    "bigint": "int",
    "hugeint": "int",
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def query_duckdb(folder: Path, statement: str) -> tuple[dict[str, str], list[tuple]]:
    """The statement's columns with their types, and its rows."""
    with duckdb.connect() as database:
        for name in TABLES:
            path = folder / f"{name}.parquet"
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = database.sql(statement)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def collect_rows(result: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))


def assert_matches_sql(result: DataFrame, folder: Path, name: str) -> None:
    columns, expected = query_duckdb(folder, SQL_QUERIES[name])
    assert list(map(_normalize_column_type, result.dtypes)) == list(
        map(_normalize_column_type, columns.items())
    )
    assert_same_rows(result, expected)


def assert_same_rows(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """The same rows, as often each, in any order. Only doubles may differ, by rounding."""
    found = sorted(
        collect_rows(found) if isinstance(found, DataFrame) else found, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for row, wanted in zip(found, expected):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} instead of {wanted}"
    assert len(found) == len(expected)


def _normalize_column_type(column: tuple[str, str]) -> tuple[str, str]:
    """A column's name and type, without the widths, in which the two engines differ."""
    name = column[0]
    data_type = column[1].lower().partition("(")[0]
    return name, _TYPE_ALIASES.get(data_type, data_type)


def _sort_key(row: Sequence) -> tuple:
    exact = [
        (0, 0) if value is None else (1, 0 if isinstance(value, float) else value)
        for value in row
    ]
    return exact, [value for value in row if isinstance(value, float)]


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
