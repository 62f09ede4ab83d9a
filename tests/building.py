"""Helpers for building small test tables and files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from navlake.sources.parquet import literal_rows
from navlake.sources.store import Store
from navlake.tables import PRICE, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE: pa.decimal128(10, 4),
}
HEADER = "Scheme Code;Type;Security Id;Scheme Name;Net Asset Value;Repurchase Price;Sale Price;Date"


def august(day: int) -> date:
    return date(2025, 8, day)


def write_table(folder: Path, table: Table, rows: list[tuple]) -> None:
    """Write ``rows`` to ``<name>.parquet``. Omitted trailing columns are filled with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    records = [dict(zip(table.columns, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table.name}.parquet"
    )


def make_df(spark, table: Table, columns: str, rows: list[tuple]):
    """Build a DataFrame with a subset of the table's ``columns``, given as space-separated names."""
    column_types = table.columns | table.optional
    return literal_rows(
        spark, {name: column_types[name] for name in columns.split()}, rows
    )


def populate_table(store, table: Table, columns: str, rows: list[tuple]) -> None:
    with store.publish():
        store.create(
            table, [name for name in columns.split() if name in table.optional]
        )
        store.append(table, make_df(store.spark, table, columns, rows))


def values(df, columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, converting decimal prices to floats."""
    rows = df.select(*columns.split()).orderBy(*columns.split()).collect()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def record(code: int, nav: object, day: int, name: str = "Some Fund") -> str:
    """Format an eight-field NAV line for the given day in August 2025."""
    return f"{code};Open;-;{name};{nav};;;{day}-Aug-2025"


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


@contextmanager
def failing_write(table: Table, after: int = 0) -> Iterator[None]:
    """Allow ``after`` writes to ``table``, fail the next one, and assert that the block raises ``ConnectionError``."""
    original_write = Store.replace_dates
    write_attempts = []

    def write_or_raise(store, target, *args, **kwargs):
        write_attempts.append(target.name)
        if target.name == table.name and write_attempts.count(table.name) > after:
            raise ConnectionError
        return original_write(store, target, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "replace_dates", write_or_raise)
        yield
