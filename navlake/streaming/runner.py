"""Streaming sources for landed files, and the runner that applies their micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from navlake.functions.file_names import ARCHIVE_GLOB, DAILY_FEED, expand_glob_to_parts
from navlake.operators.feeds import filter_daily_downloads
from navlake.session import STREAM_SETTINGS, default_settings
from navlake.sources.store import Store
from navlake.sources.text import scan_files
from navlake.tables import FEED_LINES, INDEX_QUOTES, to_ddl

FeedFormat = Literal["text", "parquet"]

# A backlog is processed in batches of at most this many files, so only one batch is retried after a failure.
FILES_PER_BATCH = 1000


def _file_stream_reader(spark: SparkSession, limited: bool = True) -> DataStreamReader:
    """Build a recursive reader. Override ``maxFileAge``, whose default skips files a week older than the newest."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", FILES_PER_BATCH) if limited else reader


def _file_path_stream(spark: SparkSession, folder: str, name_glob: str) -> DataFrame:
    """Stream the ``path`` of each new text file. The batch handler reads the file and its continuation parts."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (
        _file_stream_reader(spark)
        .load(folder, "binaryFile", schema, pathGlobFilter=name_glob)
        .select("path")
    )


def feed_stream(spark: SparkSession, folder: str, feed_format: FeedFormat) -> DataFrame:
    """Stream newly landed daily feeds for :func:`read_batch_lines`. A download is never split across batches.

    A download is a text file, or a folder of Parquet files of its captured lines that is moved in as a whole.
    """
    if feed_format == "parquet":
        return filter_daily_downloads(
            _file_stream_reader(spark, limited=False)
            .schema(to_ddl(FEED_LINES.columns))
            .parquet(folder)
        )
    return _file_path_stream(spark, folder, DAILY_FEED)


def feed_line_stream(
    spark: SparkSession, folder: str, feed_format: FeedFormat
) -> DataFrame:
    """Stream the ``line_text`` of newly landed daily feeds, with no ordering guarantee."""
    if feed_format == "parquet":
        return feed_stream(spark, folder, feed_format).select("line_text")
    return (
        _file_stream_reader(spark)
        .text(folder, pathGlobFilter=expand_glob_to_parts(DAILY_FEED))
        .toDF("line_text")
    )


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the paths of newly landed archive files for :func:`read_batch_lines`."""
    return _file_path_stream(spark, folder, ARCHIVE_GLOB)


def read_batch_lines(micro_batch: DataFrame, feed_format: FeedFormat) -> DataFrame:
    """Return a micro-batch as a line table. For text input, at most :data:`FILES_PER_BATCH` paths are collected."""
    if feed_format == "parquet":
        return micro_batch.select(*FEED_LINES.columns)
    return scan_files(
        micro_batch.sparkSession,
        [row.path for row in micro_batch.select("path").dropna().collect()],
    )


def quote_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream index polls from newly landed Parquet files."""
    return (
        _file_stream_reader(spark).schema(to_ddl(INDEX_QUOTES.columns)).parquet(folder)
    )


def run_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` exactly once per new micro-batch, and return when all available input is processed.

    The batch id is committed together with the writes of ``process_batch``. If the job fails before Spark commits
    the batch to its checkpoint, Spark replays it, and the stored id marks it as already processed.
    """

    def process_batch_once(micro_batch: DataFrame, batch_id: int) -> None:
        # A query started from a new checkpoint gets a new query id, and its batch ids restart at 0.
        progress_key = f"{name}/{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.marks.get(progress_key, -1):
            # Spark commits a batch's state only if the batch is evaluated, so force a no-op write.
            micro_batch.write.format("noop").mode("append").save()
            return
        with store.publish():
            process_batch(micro_batch)
            store.marks[progress_key] = batch_id

    writer = (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with default_settings(store.spark, STREAM_SETTINGS):
        query = writer.start(checkpointLocation=f"{store.root}/streams/{name}")
    query.awaitTermination()
