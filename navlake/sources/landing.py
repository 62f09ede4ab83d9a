"""Reconstruct the original text files from line tables, for replay or export.

Spark's text writer writes range partitions of roughly equal size, and the output files are then renamed. A file
that spans several partitions is written as ordered parts, which this package's readers treat as a single file.
"""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    min_by,
    monotonically_increasing_id,
    when,
)

from navlake.functions.file_names import (
    MAX_PARTS,
    download_folder,
    escape_file_name,
    part_name,
)
from navlake.operators.skew import broadcast_if_small
from navlake.session import checkpoint_with_metrics
from navlake.sources.filesystem import FileSystem

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Readers skip folders whose names begin with an underscore.
_STAGING_FOLDER = "_landing"


def _sort_lines_for_write(lines_df: DataFrame, whole_files: bool) -> DataFrame:
    """Repartition and sort lines for writing, returning ``path, line_text``.

    Spark strips a byte order mark (BOM) at the start of a file, so a leading BOM on a part's first line is doubled.
    """
    has_bom = col("line_text").startswith(_BYTE_ORDER_MARK)
    first_lines_df = lines_df.groupBy("path").agg(
        F.min("line_no").alias("line_no"), min_by(has_bom, "line_no").alias("first")
    )
    bom_lines_df, (bom_count,) = checkpoint_with_metrics(
        first_lines_df.filter("first"), count("*")
    )
    lines_df = lines_df.join(
        broadcast_if_small(bom_lines_df, bom_count), ["path", "line_no"], "left"
    )
    partitioned_df = (
        lines_df.repartition("path")
        if whole_files
        else lines_df.repartitionByRange("path", "line_no")
    )
    row_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sorted_df = partitioned_df.sortWithinPartitions("path", "line_no").withColumn(
        "row", row_in_partition
    )
    extra_bom = when(has_bom & (col("first") | (col("row") == 0)), _BYTE_ORDER_MARK)
    return sorted_df.select(
        "path", concat_ws("", extra_bom, "line_text").alias("line_text")
    )


def land_files(
    lines_df: DataFrame, folder: str, *subfolders: Column, whole_files: bool = False
) -> None:
    """Write one UTF-8 file per ``file_name`` into a new or empty ``folder``, under the given ``subfolders``.

    Set ``whole_files`` to avoid multipart output for external readers. Each file is then written by a single task.
    """
    fs = FileSystem(lines_df.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    path = concat_ws("/", *subfolders, escape_file_name(col("file_name"))).alias("path")
    writer = _sort_lines_for_write(
        lines_df.select(path, "line_no", "line_text"), whole_files
    ).write.partitionBy("path")
    writer.option("maxRecordsPerFile", 0).text(
        f"{folder}/{_STAGING_FOLDER}", compression="none"
    )

    parts_by_target = defaultdict(list)
    for staged_path in fs.matching(f"{folder}/{_STAGING_FOLDER}", "path=*/part-*"):
        encoded_path, partition_id = re.search(
            r"/path=([^/]*)/part-(\d+)[^/]*\Z", staged_path
        ).groups()
        parts_by_target[f"{folder}/{unquote(encoded_path)}"].append(
            (int(partition_id), staged_path)
        )
    for target, staged_parts in parts_by_target.items():
        if len(staged_parts) > MAX_PARTS:
            raise ValueError(
                f"{target} would have more than {MAX_PARTS} parts; use fewer shuffle partitions."
            )
        fs.make_folder(target.rsplit("/", 1)[0])
        sorted_paths = [staged_path for _, staged_path in sorted(staged_parts)]
        fs.align_times(sorted_paths)
        # Move the first part last, so all other parts exist by the time a reader sees it.
        for part_number, staged_path in reversed(list(enumerate(sorted_paths))):
            fs.move(staged_path, part_name(target, part_number))


def land_downloads(lines_df: DataFrame, folder: str) -> None:
    """Write each download as ``<folder>/<time fetched>/<file_name>``."""
    land_files(lines_df, folder, download_folder(col("fetched_at")))
