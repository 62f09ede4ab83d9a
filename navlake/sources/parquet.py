"""Read tables stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from navlake.tables import Table, to_ddl


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(table.columns)).parquet(table_path(data_dir, table))


def scan_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [scan_table(spark, data_dir, table) for table in tables]


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(
        "SELECT "
        + ", ".join(
            f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in columns.items()
        )
    ).limit(0)


def literal_rows(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame from job arguments, serialized as JSON to avoid time zone conversion of timestamps."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{to_ddl(columns)}>>"))
    )
