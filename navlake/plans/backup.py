"""Jobs that back up the stored tables as text files and restore them."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from navlake.errors import RowCountMismatch
from navlake.operators.merge import union_batches
from navlake.session import run_concurrently
from navlake.sources.backup import read_backup, write_backup
from navlake.sources.store import Store
from navlake.tables import STORED_TABLES, Table


def export_tables(store: Store, folder: str) -> dict[str, int]:
    """Export every stored table and its schema to ``folder``, never overwriting a backup. Returns the row counts."""

    def export_table(table: Table) -> tuple[str, int]:
        return table.name, write_backup(store.read(table), folder, table.name)

    return dict(
        run_concurrently(
            store.spark, (partial(export_table, table) for table in STORED_TABLES)
        )
    )


def describe_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the backup files and return each table's ``header`` and actual ``row_count``."""

    def describe_table(table: Table) -> DataFrame:
        df, _ = read_backup(spark, folder, table.name)
        return df.agg(lit(table.name), lit(",".join(df.columns)), count("*"))

    return union_batches(
        *(
            describe_table(table).toDF("table_name", "header", "row_count")
            for table in STORED_TABLES
        )
    )


def restore_backup(store: Store, folder: str) -> dict[str, int]:
    """Atomically restore all tables from a backup, aborting on any row count mismatch. Returns the row counts."""

    def restore_table(table: Table) -> tuple[str, int]:
        df, exported_count = read_backup(store.spark, folder, table.name)
        restored_count = store.replace(replace(table, columns=dict(df.dtypes)), df)
        if restored_count != exported_count:
            raise RowCountMismatch(
                f"{table.name}: {exported_count} rows were exported, but {restored_count} came back."
            )
        return table.name, restored_count

    with store.publish():
        return dict(
            run_concurrently(
                store.spark, (partial(restore_table, table) for table in STORED_TABLES)
            )
        )
