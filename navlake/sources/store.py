"""A versioned table store built on immutable Parquet folders and a JSON manifest.

Plain Parquet cannot be updated in place, and overwriting a folder loses data if the job fails midway. Every write
therefore goes to a new folder, and a small JSON manifest, written last, lists the folders that make up each table.
A failed job commits nothing and is safe to rerun. A write that affects only a few dates or schemes stores just that
region and supersedes it in older folders, so a daily run never rewrites the full history.

The store never deletes files and supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    month,
    pmod,
    when,
    year,
)

from navlake.functions.dates import date_literal, is_in_dates
from navlake.session import run_concurrently
from navlake.sources.filesystem import FileSystem
from navlake.sources.parquet import empty_table, table_path
from navlake.sources.regions import Region
from navlake.tables import STORED_TABLES, Table, to_ddl

_YEAR = "year"
# Salt buckets per month on write. Spark coalesces small partitions and splits large ones.
_SLICES_PER_MONTH = 64
# Each folder needs a separate scan, so the newest folders are compacted once a table exceeds this limit.
MAX_FOLDERS = 8


class Store:
    """The latest committed snapshot of the tables under ``root``. ``load_time`` overrides the timestamp on new rows."""

    def __init__(
        self, spark: SparkSession, root: str, load_time: datetime | None = None
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._fixed_time = load_time
        self.load_time = load_time or datetime.now()
        self._publishing = False
        manifests = [
            name
            for name in self._files.names(f"{self.root}/published")
            if name.endswith(".json")
        ]
        self._version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self._state = (
            json.loads(self._files.read_text(self._pointer()))
            if manifests
            else {"tables": {}, "marks": {}}
        )

    def reopen(self) -> Store:
        """Return a new store instance loaded from the latest manifest."""
        return Store(self.spark, self.root, self._fixed_time)

    def adopt(self, data_dir: str, tables: Sequence[Table] = STORED_TABLES) -> Store:
        """Register ``tables`` from the Parquet files in ``data_dir``, which are never copied or modified."""
        source_fs = FileSystem(self.spark, data_dir)

        def build_manifest_entry(table: Table) -> tuple[str, dict]:
            path = source_fs.absolute(table_path(data_dir, table))
            folders = [{"path": path, "by_year": False, "replaces": []}]
            columns = dict(self.spark.read.parquet(path).dtypes)
            counters = dict.fromkeys(("writes", "last_removal"), self.writes(table) + 1)
            return table.name, {
                "columns": columns,
                "folders": folders,
                "last_id": None,
                **counters,
            }

        with self.publish():
            self._state["tables"].update(
                run_concurrently(
                    self.spark,
                    (partial(build_manifest_entry, table) for table in tables),
                )
            )
        return self

    @contextmanager
    def publish(self) -> Iterator[None]:
        """Commit the block's writes atomically, or roll back if it raises. Nested blocks join the outer transaction."""
        if self._publishing:
            yield
            return
        snapshot = copy.deepcopy((self._version, self._state))
        self._publishing = True
        self.load_time = self._fixed_time or datetime.now()
        try:
            yield
            if (self._version, self._state) != snapshot:
                self._version += 1
                self._files.create_text(
                    self._pointer(), json.dumps(self._state, indent=1)
                )
        except BaseException:
            self._version, self._state = snapshot
            raise
        finally:
            self._publishing = False

    @property
    def marks(self) -> dict[str, int]:
        """Named counters committed with the tables, such as a stream's last batch ID."""
        return self._state["marks"]

    def table_names(self) -> list[str]:
        return sorted(self._state["tables"])

    def folders(self, table: Table) -> list[str]:
        """Return the folders in the current snapshot of ``table``. Any others are only of use to older versions."""
        return [folder["path"] for folder in self._entry(table)["folders"]]

    def read(
        self,
        table: Table,
        dates: Region | Collection[date] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the table, returning no rows if it is missing. ``dates`` and ``since`` prune other months."""
        region = None if dates is None else Region.of(dates)
        return self._read_folders(table, self._entry(table)["folders"], region, since)

    def writes(self, table: Table) -> int:
        """Return the number of writes to the table."""
        return self._entry(table).get("writes", 0)

    def written_after(self, table: Table, write_count: int) -> DataFrame | None:
        """Return at least the rows upserted after ``write_count`` writes, or ``None`` if keys may have been deleted."""
        entry = self._entry(table)
        if entry.get("last_removal", 0) > write_count:
            return None
        return self._read_folders(
            table,
            [
                folder
                for folder in entry["folders"]
                if folder.get("write", 0) > write_count
            ],
        )

    def last_id(self, table: Table) -> int:
        """Return the table's ID high-water mark. For a table from :meth:`adopt`, it is computed once and cached."""
        entry = self._entry(table)
        if entry["last_id"] is None:
            entry["last_id"] = (
                (self.read(table).agg(F.max(table.id_column)).first()[0] or 0)
                if table.id_column
                else 0
            )
        return entry["last_id"]

    def create(self, table: Table, optional_columns: Sequence[str] = ()) -> None:
        """Ensure that the table and its ``optional_columns`` exist. New columns are null for existing rows."""
        if not self._publishing:
            raise RuntimeError("Tables are changed inside `with store.publish():`.")
        entry = self._state["tables"].setdefault(table.name, self._entry(table))
        entry["columns"] |= table.columns | {
            name: table.optional[name] for name in optional_columns
        }

    def append(self, table: Table, df: DataFrame, arrival: Sequence[str] = ()) -> int:
        """Append ``df`` and return its row count. Rows with the same key are assigned IDs in ``arrival`` order."""
        return self.replace_dates(table, df, (), arrival)

    def replace(self, table: Table, df: DataFrame, arrival: Sequence[str] = ()) -> int:
        """Overwrite the entire table with ``df``, which may be derived from the same table."""
        self.create(table)
        self.last_id(table)
        self._entry(table).update(folders=[], last_removal=self.writes(table) + 1)
        return self.append(table, df, arrival)

    def rewrite(
        self, table: Table, df: DataFrame, region: Region, dealt: bool = False
    ) -> int:
        """Overwrite ``region`` with ``df``, which must contain every key already stored in that region.

        Set ``dealt`` if ``df`` already has well-sized partitions, to write it without another shuffle.
        """
        return self.replace_dates(table, df, region, keeps_keys=True, dealt=dealt)

    def replace_dates(
        self,
        table: Table,
        df: DataFrame,
        dates: Region | Collection[date],
        arrival: Sequence[str] = (),
        keeps_keys: bool = False,
        dealt: bool = False,
    ) -> int:
        """Overwrite all rows on ``dates`` with ``df``."""
        self.create(table)
        entry = self._entry(table)
        entry["writes"] = self.writes(table) + 1
        if dates and not keeps_keys:
            entry["last_removal"] = entry["writes"]
        folder = self._write_folder(table, df, Region.of(dates), arrival, dealt)
        entry["folders"].append(folder)
        if len(entry["folders"]) > MAX_FOLDERS:
            self._merge_newest_folders(table)
        return folder["rows"]

    def now(self) -> Column:
        """Return the current job's load time as a timestamp literal."""
        return lit(str(self.load_time)).cast("timestamp_ntz")

    def _write_folder(
        self,
        table: Table,
        df: DataFrame,
        replaced_region: Region,
        arrival: Sequence[str] = (),
        dealt: bool = False,
    ) -> dict:
        entry = self._entry(table)
        path = (
            f"{self.root}/{table.name}/{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        partition_cols = [_YEAR] if table.date_column else []
        df = conform_to_schema(df, entry["columns"], keep=arrival)
        if table.date_column:
            df = _cluster_for_write(table, df, arrival, dealt)
        if table.id_column:
            df = self._stamp_new_rows(table, df)
        observation = Observation()
        max_id = F.max(table.id_column or lit(0))
        df = df.select(*entry["columns"], *partition_cols)
        df = df.observe(
            observation, count("*").alias("rows"), max_id.alias("highest_id")
        )
        df.write.partitionBy(*partition_cols).parquet(path)
        entry["last_id"] = max(self.last_id(table), observation.get["highest_id"] or 0)
        return {
            "path": path,
            "by_year": bool(partition_cols),
            "replaces": sorted(map(str, replaced_region.whole_dates)),
            "replaces_cells": sorted(replaced_region.cells),
            "rows": observation.get["rows"],
            "write": entry["writes"],
        }

    def _merge_newest_folders(self, table: Table) -> None:
        """Compact the newest folders into one.

        Stop at the first folder that is much larger than all newer ones combined, to limit write amplification.
        """
        folders = self._entry(table)["folders"]
        start = len(folders) - 2
        while start and folders[start - 1].get("rows", math.inf) <= 2 * sum(
            f.get("rows", 0) for f in folders[start:]
        ):
            start -= 1
        replaced_region = reduce(
            Region.__or__, map(_get_replaced_region, folders[start:])
        )
        folders[start:] = [
            self._write_folder(
                table, self._read_folders(table, folders[start:]), replaced_region
            )
        ]

    def _stamp_new_rows(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign a surrogate ID and the load time to rows that have no ID.

        This runs in the write stage, so a retried task regenerates all of its IDs and cannot create duplicates.
        """
        existing_id = col(table.id_column)
        last_id = self.last_id(table)
        return df.withColumns(
            {
                table.id_column: coalesce(
                    existing_id, monotonically_increasing_id() + (last_id + 1)
                ),
                "created_at": when(existing_id.isNull(), self.now()).otherwise(
                    col("created_at")
                ),
            }
        )

    def _read_folders(
        self,
        table: Table,
        folders: Sequence[dict],
        region: Region | None = None,
        since: date | None = None,
    ) -> DataFrame:
        folder_dfs, superseded = [], Region()
        for folder in reversed(folders):
            if region is None or not region.dates <= superseded.whole_dates:
                folder_dfs.append(self._scan(table, folder, superseded, region, since))
            superseded |= _get_replaced_region(folder)
        if not folder_dfs:
            return empty_table(self.spark, self._entry(table)["columns"])
        df = reduce(DataFrame.union, folder_dfs)
        return (
            df.filter(region.holds(table.date_column))
            if region and region.cells
            else df
        )

    def _scan(
        self,
        table: Table,
        folder: dict,
        superseded: Region,
        region: Region | None,
        since: date | None,
    ) -> DataFrame:
        columns = self._entry(table)["columns"]
        partition_schema = {_YEAR: "int"} if folder["by_year"] else {}
        df = self.spark.read.schema(to_ddl(columns | partition_schema)).parquet(
            folder["path"]
        )
        if region is not None:
            dates = region.dates - superseded.whole_dates
            superseded = Region(cells=superseded.cells)
            df = df.filter(is_in_dates(table.date_column, dates))
            if partition_schema:
                df = df.filter(col(_YEAR).isin(sorted({day.year for day in dates})))
        if superseded:
            df = df.filter(~superseded.holds(table.date_column))
        if since is not None:
            df = df.filter(col(table.date_column) >= date_literal(since))
            if partition_schema:
                df = df.filter(col(_YEAR) >= since.year)
        return df.drop(*partition_schema)

    def _entry(self, table: Table) -> dict:
        return self._state["tables"].get(table.name) or {
            "columns": dict(table.columns),
            "folders": [],
            "last_id": 0,
        }

    def _pointer(self) -> str:
        return f"{self.root}/published/{self._version:08d}.json"


def _get_replaced_region(folder: dict) -> Region:
    return Region(
        frozenset(map(date.fromisoformat, folder["replaces"])),
        frozenset(folder.get("replaces_cells", ())),
    )


def _cluster_for_write(
    table: Table, df: DataFrame, arrival: Sequence[str], dealt: bool
) -> DataFrame:
    """Repartition and sort ``df`` for evenly sized files that each span few months, regardless of month or key skew.

    Pre-partitioned input (``dealt``) is only sorted, which still lets readers skip the Parquet pages of other months.
    """
    df = df.withColumns(
        {_YEAR: year(table.date_column), "month": month(table.date_column)}
    )
    sort_cols = [_YEAR, "month", *table.sort_by, *arrival]
    if dealt:
        return df.sortWithinPartitions(*sort_cols)
    if arrival:
        # Range partitioning preserves each key's arrival order across partitions, at the cost of a sampling pass.
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    salt = pmod(
        F.hash(*table.sort_by, *filter(None, [table.id_column])), _SLICES_PER_MONTH
    )
    return (
        df.withColumn("slice", salt)
        .hint("rebalance", _YEAR, "month", "slice")
        .sortWithinPartitions(*sort_cols)
    )


def conform_to_schema(
    df: DataFrame, columns: dict[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast ``columns``, filling missing ones with null, then append the helper columns in ``keep``."""
    existing_cols = set(df.columns)
    cast_exprs = [
        f"CAST({f'`{name}`' if name in existing_cols else 'NULL'} AS {dtype}) `{name}`"
        for name, dtype in columns.items()
    ]
    return df.selectExpr(*cast_exprs, *(name for name in keep if name not in columns))
