"""Build landing file names and parse metadata from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    try_url_decode,
    url_encode,
    when,
)

from navlake.functions.text import MONTH_NAMES, as_feed_date

DAILY_FEED = "NAVAll.txt"
ARCHIVE_GLOB = "mf_*.txt"
PART_GLOB = ".part-" + "[0-9]" * 5
MAX_PARTS = 2**15

# Downloads reuse file names, so each is stored in a timestamped folder, such as 20250820T233220.
_DOWNLOAD_FOLDER_PATTERN = r"\A([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2}(?:\.[0-9]{1,6})?)\z"


def escape_file_name(name: Column) -> Column:
    """Escape ``name`` into a valid file name that Spark does not treat as hidden or compressed.

    Safe names are unchanged. Unsafe characters are percent-encoded, and an empty name becomes a single percent sign.
    """
    escaped = replace(
        replace(url_encode(name), lit("+"), lit("%20")), lit("*"), lit("%2A")
    )
    escaped = regexp_replace(
        regexp_replace(escaped, r"\A\.|\.(?!(?:.*\.)?txt\z)", "%2E"), r"\A_", "%5F"
    )
    return (
        when(name.rlike(r"\A[A-Za-z0-9][\w.-]*\.txt\z"), name)
        .when(name == "", "%")
        .otherwise(escaped)
    )


def percent_decode(text: Column) -> Column:
    """Decode a URI or the output of :func:`escape_file_name`, preserving plus signs and invalid escapes."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return (
        when(~text.contains("%"), text)
        .when(text == "%", "")
        .otherwise(coalesce(decoded, text))
    )


def part_name(name: str, part_number: int) -> str:
    """Return the name of one part of a multipart file. Part 0 keeps ``name``; later parts get a numbered suffix."""
    return f"{name}.part-{part_number:05d}" if part_number else name


def expand_glob_to_parts(pattern: str) -> str:
    """Extend a glob pattern to also match the numbered parts of multipart files."""
    return f"{pattern}{{,{PART_GLOB}}}"


def parse_part_name(stored_name: Column) -> tuple[Column, Column]:
    """Split the output of :func:`part_name` into the original file name and the part number."""
    is_part = substring(stored_name, -11, 6) == ".part-"
    number = coalesce(
        when(is_part, substring(stored_name, -5, 5).try_cast("bigint")), lit(0)
    )
    return (
        when(number > 0, left(stored_name, length(stored_name) - 11)).otherwise(
            stored_name
        ),
        number,
    )


def is_archive_file(file_name: Column) -> Column:
    """Check whether ``file_name`` matches the naming pattern of a fund house's history file."""
    return file_name.startswith("mf_") & file_name.endswith(".txt")


def archive_amc_code(file_name: Column) -> Column:
    """Extract the AMC code from ``mf_<code>.txt`` or ``mf_<code>_<suffix>.txt``; null for any other name."""
    digits = regexp_extract(file_name, r"\Amf_([0-9]{1,18})[_.]", 1)
    return when(is_archive_file(file_name), digits.try_cast("bigint"))


def snapshot_name(day: date) -> str:
    """Return the snapshot file name for ``day``, such as ``NAVAll_05-Aug-2025.txt``."""
    return f"NAVAll_{day.day:02d}-{MONTH_NAMES[day.month - 1]}-{day.year:04d}.txt"


def snapshot_date(file_name: Column) -> Column:
    """Parse the date from a snapshot file name; null if it is missing or invalid."""
    return as_feed_date(regexp_extract(file_name, r"\ANAVAll_(.*)\.txt\z", 1))


def download_folder(fetched_at: Column) -> Column:
    """Return the folder name for files downloaded at ``fetched_at``."""
    return translate(fetched_at.cast("string"), " -:", "T")


def download_time(file_path: Column) -> Column:
    """Parse the timestamp from a file's parent folder; null unless it is in the :func:`download_folder` format."""
    folder = substring_index(substring_index(file_path, "/", -2), "/", 1)
    timestamp = regexp_replace(
        folder, _DOWNLOAD_FOLDER_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return when(folder.rlike(_DOWNLOAD_FOLDER_PATTERN), timestamp)
