"""Read landed price files as *line tables*: ``file_name, fetched_at, line_no, line_text``.

Spark reads a large file in parallel splits, and line order matters because a heading applies to the records below
it. ``line_no`` recovers that order without a shuffle. It increases within a file but has gaps between splits.
File names are percent-decoded, and a multipart file is read as a single file.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
)

from navlake.errors import EmptyInputError
from navlake.functions import file_names
from navlake.functions.file_names import (
    ARCHIVE_GLOB,
    PART_GLOB,
    parse_part_name,
    percent_decode,
)
from navlake.operators.feeds import file_key_columns
from navlake.operators.skew import broadcast_if_small
from navlake.session import checkpoint_with_metrics, read_with_settings
from navlake.sources.filesystem import FileSystem, literally
from navlake.sources.parquet import empty_table
from navlake.tables import FEED_LINES

# The path of a landed file or folder, or an existing line table.
LineSource = str | DataFrame

# monotonically_increasing_id() counts a task's rows in its low 33 bits. Higher bits hold the split, then the part.
_ROW_BITS, _SPLIT_BITS = 33, 15
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def _download_metadata_columns(metadata: Column) -> list[Column]:
    """Return the file name and download time, parsed from the folder name or defaulting to the modification time."""
    modified_at = metadata["file_modification_time"].cast("timestamp_ntz")
    # Spark URI-encodes file names on top of the encoding they were landed with, so decode twice.
    name, _ = parse_part_name(metadata["file_name"])
    decoded_name = when(
        metadata["file_name"].contains("%"), percent_decode(percent_decode(name))
    ).otherwise(name)
    fetched_at = coalesce(file_names.download_time(metadata["file_path"]), modified_at)
    return [decoded_name.alias("file_name"), fetched_at.alias("fetched_at")]


def _to_line_table(raw_lines: DataFrame) -> DataFrame:
    metadata = col("_metadata")
    start = metadata["file_block_start"]
    length = metadata["file_block_length"]
    # All splits of a file have the same length, except the last.
    is_last_split = start + length >= metadata["file_size"]
    split_index = (
        when(start == 0, 0)
        .when(is_last_split, 2**_SPLIT_BITS - 1)
        .otherwise(start / length)
        .cast("bigint")
    )
    _, part_index = parse_part_name(metadata["file_name"])
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    line_no = (
        shiftleft(shiftleft(part_index, _SPLIT_BITS) + split_index, _ROW_BITS)
        + row_index
        + 1
    )
    return raw_lines.select(
        *_download_metadata_columns(metadata),
        line_no.alias("line_no"),
        col("value").alias("line_text"),
    )


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Add ``line_position``, a consecutive 1-based line number. ``lines`` must contain every line of its files.

    ``line_no`` is consecutive within a split, so a per-split offset is enough and avoids sorting the text.
    """
    file_key = file_key_columns(lines)
    with_split = lines.withColumn("split", shiftright("line_no", _ROW_BITS))
    split_stats = with_split.groupBy(*file_key, "split").agg(
        count("*").alias("lines"), F.max("line_no").alias("last")
    )
    offset = F.sum("lines").over(Window.partitionBy(*file_key).orderBy("split")) - col(
        "last"
    )
    offsets, (split_count,) = checkpoint_with_metrics(
        split_stats.select(*file_key, "split", offset.alias("shift")), count("*")
    )
    with_offset = with_split.join(
        broadcast_if_small(offsets, split_count), [*file_key, "split"]
    )
    return with_offset.select(
        *lines.columns, (col("line_no") + col("shift")).alias("line_position")
    )


def _validate_and_escape_path(spark: SparkSession, path: str) -> str:
    """Check that ``path`` exists and return it with its glob characters escaped."""
    if not FileSystem(spark, path).exists(path):
        raise EmptyInputError(f"{path} does not exist.")
    return literally(path)


def _read_lines(spark: SparkSession, paths: list[str], **options: object) -> DataFrame:
    # Spark sizes splits by the cores currently available. Pin the minimum partition count to its current value, so
    # that line numbers stay the same if executors are added or removed between two scans.
    settings = {
        _MIN_PARTITIONS_SETTING: spark.conf.get(_MIN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    }
    return read_with_settings(
        spark,
        settings,
        lambda session: _to_line_table(session.read.text(paths, **options)),
    )


def scan_feed_lines(
    spark: SparkSession, path: str, name_glob: str = "*", recursive: bool = False
) -> DataFrame:
    """Read the lines of one UTF-8 file, or of the files in a folder that match ``name_glob``."""
    if FileSystem(spark, path).is_file(path):
        return scan_files(spark, [path])
    options = {
        "pathGlobFilter": file_names.expand_glob_to_parts(name_glob),
        "recursiveFileLookup": recursive,
    }
    return _read_lines(spark, [_validate_and_escape_path(spark, path)], **options)


def scan_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the given files, including all their parts. The paths must be on the same file system."""
    if not paths:
        return empty_table(spark, FEED_LINES.columns)
    fs = FileSystem(spark, paths[0])
    input_paths = set(map(fs.absolute, paths))
    folders = {path.rsplit("/", 1)[0] for path in input_paths}
    parts = (
        part for folder in folders for part in fs.matching(folder, f"*{PART_GLOB}")
    )
    input_paths |= {part for part in parts if part.rsplit(".", 1)[0] in input_paths}
    return _read_lines(spark, sorted(map(literally, input_paths)))


def as_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Return ``source`` as a line table, reading it if it is a path."""
    return scan_feed_lines(spark, source) if isinstance(source, str) else source


def as_archive_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Return ``source`` as an archive line table, in which files are keyed by name only."""
    return as_lines(spark, source).drop("fetched_at")


def scan_amc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``mf_*.txt`` files directly in ``folder``, adding the AMC code from the file name if present."""
    lines = scan_feed_lines(spark, folder, ARCHIVE_GLOB).drop("fetched_at")
    return lines.withColumn("amc_code", file_names.archive_amc_code(col("file_name")))


def scan_dated_snapshots(
    spark: SparkSession, folder: str, dates: Collection[date]
) -> DataFrame:
    """Recursively read the snapshot files for ``dates`` under ``folder``. No other file is opened."""
    return scan_feed_lines(
        spark,
        folder,
        "{" + ",".join(map(file_names.snapshot_name, dates)) + "}",
        recursive=True,
    )


def list_files(
    spark: SparkSession, folder: str, name_glob: str = "*", recursive: bool = False
) -> DataFrame:
    """List files as ``file_name, fetched_at, path`` without reading them. Continuation parts are excluded."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_glob, recursiveFileLookup=recursive
    )
    metadata = col("_metadata")
    first_parts = reader.load(_validate_and_escape_path(spark, folder)).filter(
        parse_part_name(metadata["file_name"])[1] <= 0
    )
    return first_parts.select(*_download_metadata_columns(metadata), "path")


def iter_file_batches(
    files: DataFrame, order: str, batch_size: int
) -> Iterator[list[Row]]:
    """Yield the rows of :func:`list_files` in ascending ``order``, fetching at most ``batch_size`` at a time."""
    sort_key = struct(col(order).cast("string"), "path")
    remaining = files
    while (
        batch := remaining.withColumn("position", sort_key)
        .orderBy("position")
        .take(batch_size)
    ):
        yield batch
        if len(batch) < batch_size:
            return
        remaining = files.filter(sort_key > struct(*map(lit, batch[-1].position)))
