"""Helpers for comparing Spark results with DuckDB reference results and inspecting query plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from navlake.queries.catalog import QUERIES


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error cannot reorder rows that differ in those columns."""
    non_list_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        non_list_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-8, err_msg=name
        )
    elif not actual.equals(expected):
        assert actual.type == expected.type, name
        assert actual.to_pylist() == expected.to_pylist(), name


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` and ``sql`` yield the same schema and rows (any order, duplicates included). Return the row count."""
    actual = _sort_for_comparison(df.toArrow())
    expected = _sort_for_comparison(connect_duckdb(data_dir).sql(sql).to_arrow_table())
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Capturing ``explain`` output instead would interleave plans across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every DataFrame checkpointed or written inside the block."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint
    original_write = ClassicDataFrame.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            lambda df: original_checkpoint(record_plan(df)),
        )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(lambda df: original_write(record_plan(df))),
        )
        yield plans


@contextmanager
def shuffled_for_joins() -> Iterator[list[int]]:
    """Record the left-side row count of each join inside the block whose right side has no broadcast hint."""
    left_row_counts = []
    broadcast_dfs = []
    original_join = ClassicDataFrame.join
    original_broadcast = broadcast

    def record_broadcast(df: DataFrame) -> DataFrame:
        broadcast_dfs.append(hinted_df := original_broadcast(df))
        return hinted_df

    def record_join(df: DataFrame, other: DataFrame, *args: object) -> DataFrame:
        if not any(other is hinted_df for hinted_df in broadcast_dfs):
            left_row_counts.append(df.count())
        return original_join(df, other, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(F, "broadcast", record_broadcast)
        patch.setattr(ClassicDataFrame, "join", record_join)
        yield left_row_counts
