"""Queries over the raw inputs: daily feeds, snapshots, archive files, index bars and polls."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navlake.analytics import feed_reports, schemes
from navlake.functions.dates import recent_days
from navlake.functions.file_names import snapshot_date, snapshot_name
from navlake.functions.text import split_plain
from navlake.operators import archive, feeds, indices, master, merge
from navlake.operators.skew import ensure_min_parallelism
from navlake.plans.archive import NAMED_COLUMNS, weekly_records
from navlake.plans.benchmarks import HISTORY_START, MAIN_INDICES, check_landed_quotes
from navlake.queries.trial import (
    RUN_DATE,
    archive_lines,
    read_daily_feeds,
    read_latest_feed,
    create_scratch_store,
)
from navlake.session import checkpoint, new_scratch_path
from navlake.sources import text
from navlake.sources.indices import land_polls
from navlake.sources.landing import land_downloads, land_files
from navlake.sources.parquet import scan_table
from navlake.tables import (
    ARCHIVE_LINES,
    BENCHMARKS,
    DOWNLOAD,
    FEED_LINES,
    INDEX_BARS,
    INDEX_QUOTES,
)


def _read_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_daily_feeds(spark, data_dir))


def _with_positions_and_fields(lines: DataFrame) -> DataFrame:
    return text.with_line_positions(lines).withColumn(
        "line_fields", split_plain(col("line_text"))
    )


def scan_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive as text files and read each line back with its position, fields and AMC code."""
    landing_dir = new_scratch_path(spark, "archive")
    land_files(
        scan_table(spark, data_dir, ARCHIVE_LINES), landing_dir, whole_files=True
    )
    lines = _with_positions_and_fields(text.scan_amc_archive(spark, landing_dir))
    return lines.select("file_name", "line_position", "amc_code", "line_fields")


def scan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every download as a text file and read each line back with its position and fields."""
    landing_dir = new_scratch_path(spark, "feeds")
    land_downloads(scan_table(spark, data_dir, FEED_LINES), landing_dir)
    lines = _with_positions_and_fields(
        text.scan_feed_lines(spark, landing_dir, recursive=True)
    )
    return lines.select(*DOWNLOAD, "line_position", "line_fields")


def scan_dated_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the last ten days of snapshots and read each line back with the date parsed from its file name."""
    landing_dir = new_scratch_path(spark, "feeds")
    dates = recent_days(run_date, 10)
    lines = scan_table(spark, data_dir, FEED_LINES)
    land_downloads(
        lines.filter(col("file_name").isin(*map(snapshot_name, dates))), landing_dir
    )
    lines = _with_positions_and_fields(
        text.scan_dated_snapshots(spark, landing_dir, dates)
    )
    file_date = snapshot_date(col("file_name")).alias("snapshot_date")
    return lines.select(file_date, "fetched_at", "line_position", "line_fields")


def parse_nav_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse eight-field records from all daily feeds, dropping lines with an invalid code, date or price."""
    return feeds.parse_nav_strict(_read_daily_lines(spark, data_dir)).drop("file_name")


def parse_quoted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all daily feeds with the quote-aware parser used by the daily refresh."""
    return feeds.parse_quoted_feed(_read_daily_lines(spark, data_dir)).drop("file_name")


def parse_nav_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse six-field records from all daily feeds. The eight-field parsers drop these."""
    return feeds.parse_nav_snapshot(_read_daily_lines(spark, data_dir)).drop(
        "file_name", "repurchase_price", "sale_price"
    )


def parse_nav_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archive records in either layout as the weekly load does, setting invalid prices to null."""
    return weekly_records(archive_lines(spark, data_dir)).select(
        *archive.ARCHIVE_ORDER, *NAMED_COLUMNS
    )


def parse_dated_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Parse the last ten days of snapshots, taking the date from the file name and the AMC from the heading."""
    records = feeds.parse_dated_snapshots(
        scan_table(spark, data_dir, FEED_LINES), recent_days(run_date, 10)
    )
    return records.drop(*DOWNLOAD)


def extract_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company table from the latest daily feed, with one row per heading."""
    return master.extract_companies(
        master.parse_master_entries(read_latest_feed(spark, data_dir))
    )


def distinct_batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates affected by merging all daily feeds, with the key count for each."""
    return merge.distinct_batch_dates(
        feeds.build_daily_batch(
            feeds.parse_quoted_feed(_read_daily_lines(spark, data_dir))
        )
    )


def label_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed line and attach its parent headings."""
    return feed_reports.classify_lines(scan_table(spark, data_dir, FEED_LINES))


def profile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the layout of each download to detect format changes, error pages and truncated files."""
    return feed_reports.profile_feed(scan_table(spark, data_dir, FEED_LINES))


def sample_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample representative lines from each download for manual inspection."""
    return feed_reports.sample_lines(scan_table(spark, data_dir, FEED_LINES))


def compare_feed_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines accepted by each parser, per download."""
    return feed_reports.compare_dialects(
        ensure_min_parallelism(scan_table(spark, data_dir, FEED_LINES))
    )


def nav_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every restatement of a previously published NAV in the daily feeds."""
    return feed_reports.find_nav_restatements(
        feeds.parse_quoted_feed(_read_daily_lines(spark, data_dir))
    )


def archive_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines the strict load accepts and skips per archive file, plus a totals row with a null file name."""
    validated = archive.judged_archive(
        archive_lines(spark, data_dir), partial(feeds.judge_strictly, columns=[])
    )
    stats = checkpoint(archive.file_load_stats(validated))
    return merge.union_batches(stats, stats.agg(*archive.load_totals()))


def scheme_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each scheme's name history from the archive, with validity periods (SCD Type 2)."""
    return schemes.name_history(archive.archive_records(archive_lines(spark, data_dir)))


def scheme_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the scheme codes each fund has had over time, using the security IDs in the archive."""
    return schemes.scheme_lineages(archive_lines(spark, data_dir))


def clean_index_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping downloads to one official close per ticker and day."""
    return indices.clean_index_series(scan_table(spark, data_dir, INDEX_BARS))


def scan_index_bars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw bars in scope for the index load: the main tickers, up to the day before ``run_date``."""
    return indices.select_bars(
        scan_table(spark, data_dir, INDEX_BARS),
        MAIN_INDICES.values(),
        HISTORY_START,
        run_date,
    )


def parse_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the index level from each polled payload. Failed polls yield null."""
    return indices.parse_index_quotes(scan_table(spark, data_dir, INDEX_QUOTES))


def scan_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the polls as files and read each back with its index, level and validation status."""
    landing_dir = new_scratch_path(spark, "quotes")
    land_polls(scan_table(spark, data_dir, INDEX_QUOTES), landing_dir)
    return check_landed_quotes(
        create_scratch_store(spark, data_dir, BENCHMARKS), landing_dir
    )
