"""Helpers for writing small test warehouses from Python dicts. Omitted columns are null."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import model

TABLES = {table.name: table for table in model.STAR_TABLES + model.FEEDS}
FIRST_DAY = date(2024, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    model.AMOUNT_TYPE: pa.decimal128(10, 2),
    model.FRACTION_TYPE: pa.decimal128(5, 2),
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def day_key(offset: int) -> int:
    return int(day(offset).strftime("%Y%m%d"))


def make_date_rows(offsets: range) -> list[dict]:
    return [
        {
            "date_key": day_key(n),
            "full_date": day(n),
            "year": day(n).year,
            "month": day(n).month,
            "day": day(n).day,
        }
        for n in offsets
    ]


def make_sale(unit_price=10, on: int = 0, **overrides) -> dict:
    """Build a sale dated `on` days after `FIRST_DAY`. Defaults to one undiscounted unit of product 1 at store 1."""
    defaults = {
        "date_key": day_key(on),
        "product_key": 1,
        "store_key": 1,
        "qty": 1,
        "discount_pct": 0,
    }
    return {**defaults, "unit_price": unit_price, **overrides}


def append_rows(folder: Path, table_name: str, rows: list[dict]) -> None:
    """Append `rows` to a table as a new Parquet file. Omitted keys continue from the existing row count."""
    table = TABLES[table_name]
    path = folder / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    files = list(path.iterdir())
    first_key = 1 + sum(pq.read_metadata(file).num_rows for file in files)
    keyed_rows = [{table.key: key, **row} for key, row in enumerate(rows, first_key)]
    assert all(row.keys() <= table.columns.keys() for row in keyed_rows)
    columns = {
        column: _to_arrow_array([row.get(column) for row in keyed_rows], data_type)
        for column, data_type in table.columns.items()
    }
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), path / ".arriving")
    (path / ".arriving").rename(path / f"{len(files)}.parquet")


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all ten tables; any not provided are written empty."""
    assert tables.keys() <= TABLES.keys()
    for table_name in TABLES:
        append_rows(folder, table_name, tables.get(table_name, []))
    return folder


def write_tables_with_defaults(folder: Path, **tables: list[dict]) -> Path:
    """Like `write_tables`, with defaults for the date, store and product dimensions that `make_sale` references."""
    defaults = {
        "dim_date": make_date_rows(range(366)),
        "dim_store": [{"store_name": "Web", "channel": "Online"}],
        "dim_product": [
            {"product_id": "P1", "product_name": "Spade", "category": "Garden"}
        ],
    }
    return write_tables(folder, **{**defaults, **tables})


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        values = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(values, _ARROW_TYPES[data_type])
