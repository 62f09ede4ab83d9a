"""Read and write index data in the landing zone: daily bars and polled quotes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, xxhash64

from navlake.functions.file_names import download_time
from navlake.sources.filesystem import FileSystem, literally
from navlake.sources.parquet import empty_table
from navlake.sources.store import conform_to_schema
from navlake.tables import INDEX_BARS, INDEX_QUOTES, to_ddl

# Subfolder for batched polls, stored as JSON Lines with the INDEX_QUOTES schema.
POLLS_SUBFOLDER = "polls"


def scan_index_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read raw index bars from Parquet, or from CSV with a header if ``path`` ends in ``.csv``.

    A missing or empty source returns an empty DataFrame. Missing columns are filled with nulls.
    """
    if not FileSystem(spark, path).exists(path):
        return empty_table(spark, INDEX_BARS.columns)
    if not path.endswith(".csv"):
        return spark.read.schema(to_ddl(INDEX_BARS.columns)).parquet(literally(path))
    raw_df = conform_to_schema(
        spark.read.csv(literally(path), header=True),
        dict.fromkeys(INDEX_BARS.columns, "string"),
    )
    return raw_df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in INDEX_BARS.columns.items()}
    )


def land_polls(polls_df: DataFrame, folder: str) -> None:
    """Write polls under ``folder`` as JSON Lines with string payloads. Null payloads are written as empty strings."""
    string_cols = {
        "fetched_at": col("fetched_at").cast("string"),
        "payload": coalesce("payload", lit("")),
    }
    polls_df.select(*INDEX_QUOTES.columns).withColumns(string_cols).write.json(
        f"{folder}/{POLLS_SUBFOLDER}"
    )


def _read_raw_payloads(
    spark: SparkSession, paths: list[str], benchmark_name: str
) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    normalized_uri = regexp_replace("uri", r"\A(\w+):/+", "$1:/")
    # Spark includes empty files in inputFiles() but returns no rows for them.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    contents_df = files_df.withColumn("uri", col("_metadata.file_path")).withColumn(
        "uri", normalized_uri
    )
    return (
        listing_df.withColumn("uri", normalized_uri)
        .join(contents_df, "uri", "left")
        .select(
            xxhash64("uri").alias("quote_id"),
            lit(benchmark_name).alias("benchmark_name"),
            coalesce(
                download_time(col("uri")), col("modificationTime").cast("timestamp_ntz")
            ).alias("fetched_at"),
            coalesce(col("content").cast("string"), lit("")).alias("payload"),
        )
    )


def scan_index_quotes(
    spark: SparkSession, folder: str, benchmark_name: str
) -> DataFrame:
    """Read polled quotes from ``folder``, returning an empty DataFrame if it is missing or empty.

    Every file not written by :func:`land_polls` is treated as one raw payload for ``benchmark_name``. Its ID is a
    hash of its path. Its fetch time comes from the folder name, or else the modification time for non-empty files.
    """
    names = [
        name
        for name in FileSystem(spark, folder).names(folder)
        if not name.startswith(("_", "."))
    ]
    polls_df = empty_table(spark, INDEX_QUOTES.columns)
    if POLLS_SUBFOLDER in names:
        reader = spark.read.schema(
            to_ddl(INDEX_QUOTES.columns | {"fetched_at": "string"})
        )
        polls_df = conform_to_schema(
            reader.json(literally(f"{folder}/{POLLS_SUBFOLDER}"), encoding="UTF-8"),
            INDEX_QUOTES.columns,
        )
    if payload_paths := [
        literally(f"{folder}/{name}") for name in names if name != POLLS_SUBFOLDER
    ]:
        polls_df = polls_df.union(
            _read_raw_payloads(spark, payload_paths, benchmark_name)
        )
    return polls_df
