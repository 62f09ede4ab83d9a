"""Replay captured inputs through a streaming job by moving them incrementally into a watched folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, pmod, unix_date

from navlake.functions.file_names import download_folder
from navlake.session import new_scratch_path
from navlake.sources.filesystem import FileSystem
from navlake.sources.landing import land_files
from navlake.sources.store import Store

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Inbox:
    """A stream's source ``folder`` and a staging folder, ``waiting``, of numbered deliveries to move into it."""

    files: FileSystem
    waiting: str
    folder: str

    @classmethod
    def create(cls, spark: SparkSession) -> Inbox:
        root = new_scratch_path(spark, "replay")
        inbox = cls(FileSystem(spark, root), f"{root}/waiting", f"{root}/inbox")
        inbox.files.make_folder(inbox.folder)
        return inbox

    def deliver(self, delivery_number: int) -> None:
        staged_path = f"{self.waiting}/delivery={delivery_number}"
        if self.files.exists(staged_path):
            self.files.move(staged_path, f"{self.folder}/{delivery_number}")


def _delivery_folder(delivery_number: Column) -> Column:
    return concat(lit("delivery="), delivery_number)


def _delivery_number_by_fetch_date(lines: DataFrame) -> Column:
    """Assign delivery numbers by splitting the fetch date range of ``lines`` into equal-width buckets."""
    fetch_day = unix_date(col("fetched_at").cast("date"))
    first_day, last_day = (
        value or 0 for value in lines.agg(F.min(fetch_day), F.max(fetch_day)).first()
    )
    return floor((fetch_day - first_day) * NUM_DELIVERIES / (last_day - first_day + 1))


def _parquet_inbox(rows: DataFrame, delivery_number: Column) -> Inbox:
    inbox = Inbox.create(rows.sparkSession)
    rows.withColumn("delivery", delivery_number).write.partitionBy("delivery").parquet(
        inbox.waiting
    )
    return inbox


def feed_file_inbox(lines: DataFrame) -> Inbox:
    """Stage downloads as text files for delivery in fetch order."""
    inbox = Inbox.create(lines.sparkSession)
    land_files(
        lines,
        inbox.waiting,
        _delivery_folder(_delivery_number_by_fetch_date(lines)),
        download_folder(col("fetched_at")),
    )
    return inbox


def feed_line_inbox(lines: DataFrame) -> Inbox:
    """Stage downloads as Parquet files, which preserve line numbers, for delivery in fetch order."""
    return _parquet_inbox(lines, _delivery_number_by_fetch_date(lines))


def archive_inbox(lines: DataFrame) -> Inbox:
    """Stage archive files for delivery in arbitrary order."""
    inbox = Inbox.create(lines.sparkSession)
    land_files(
        lines,
        inbox.waiting,
        _delivery_folder(pmod(F.hash("file_name"), NUM_DELIVERIES)),
    )
    return inbox


def quote_inbox(polls: DataFrame) -> Inbox:
    """Stage polls as Parquet files for delivery in arbitrary order, so that many arrive late."""
    return _parquet_inbox(polls, pmod(F.hash("quote_id"), NUM_DELIVERIES))


def replay(
    stream_job: Callable[..., None], store: Store, *inboxes: Inbox, **options: object
) -> Store:
    """Restart ``stream_job`` after each delivery and run it to completion. Return the updated store."""
    for delivery_number in range(NUM_DELIVERIES):
        for inbox in inboxes:
            inbox.deliver(delivery_number)
        stream_job(store.reopen(), *(inbox.folder for inbox in inboxes), **options)
    return store.reopen()
