"""Queries that run a load job against a scratch store and return the resulting table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navlake.functions.dates import recent_days
from navlake.operators.comparison import COMPARISON_COLUMNS
from navlake.operators.indices import get_latest_payload
from navlake.operators.master import with_company_names
from navlake.plans import archive, backlog, benchmarks, daily, initial, master
from navlake.queries.trial import (
    RUN_DATE,
    archive_lines,
    read_daily_feeds,
    read_latest_feed,
    log,
    refusal_logged,
    create_scratch_store,
)
from navlake.session import new_scratch_path
from navlake.sources.database import Database
from navlake.sources.landing import land_downloads, land_files
from navlake.sources.parquet import scan_table, table_path
from navlake.sources.store import Store, conform_to_schema
from navlake.tables import (
    ARCHIVE_LINES,
    AUDIT,
    BENCHMARK_HISTORY,
    BENCHMARKS,
    COMPANIES,
    CURRENT_NAV,
    FEED_LINES,
    INDEX_BARS,
    INDEX_KEY,
    INDEX_QUOTES,
    MAPPING,
    NAV_COLUMNS,
    NAV_HISTORY,
    PERCENTAGES,
    SCHEMES,
)

DATABASE_URL_SETTING = "spark.navlake.jdbc.url"

_DAILY_TABLES = (NAV_HISTORY, CURRENT_NAV, BENCHMARKS, BENCHMARK_HISTORY, AUDIT)


def _read_latest_quote(spark: SparkSession, data_dir: str) -> str | None:
    return get_latest_payload(
        scan_table(spark, data_dir, INDEX_QUOTES), daily.DAILY_BENCHMARK
    )


def _build_refreshed_store(spark: SparkSession, data_dir: str, run_date: date) -> Store:
    store = create_scratch_store(spark, data_dir, *_DAILY_TABLES)
    with refusal_logged():
        log.info(
            daily.daily_refresh(
                store,
                run_date,
                read_latest_feed(spark, data_dir),
                _read_latest_quote(spark, data_dir),
            )
        )
    return store


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily refresh with the latest feed and quote, and return NAV history."""
    return (
        _build_refreshed_store(spark, data_dir, run_date)
        .read(NAV_HISTORY)
        .select(*NAV_COLUMNS, *PERCENTAGES)
    )


def daily_refresh_index_level(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily refresh and return index history, including the day's quote and its growth."""
    levels = _build_refreshed_store(spark, data_dir, run_date).read(BENCHMARK_HISTORY)
    conformed = conform_to_schema(
        levels, BENCHMARK_HISTORY.columns | BENCHMARK_HISTORY.optional
    )
    return conformed.select(*INDEX_KEY, "index_value", "growth_from_start_pct")


def daily_compare(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the comparison job on the latest feed and quote, and return the trailing month of NAVs vs. benchmarks."""
    store = create_scratch_store(spark, data_dir, *_DAILY_TABLES, SCHEMES, MAPPING)
    log.info(
        daily.daily_compare(
            store,
            run_date,
            read_latest_feed(spark, data_dir),
            _read_latest_quote(spark, data_dir),
        )
    )
    return daily.stored_comparison(store, run_date).select(*COMPARISON_COLUMNS)


def promote_current_to_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append the current table's rows for ``run_date`` to NAV history and return the result."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY, CURRENT_NAV)
    log.info("Promoted %d rows.", daily.promote_current_to_history(store, run_date))
    return store.read(NAV_HISTORY).select(*NAV_COLUMNS)


def load_current_nav(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Refresh the current table from the latest feed's six-field records and return it."""
    store = create_scratch_store(spark, data_dir, CURRENT_NAV)
    with refusal_logged():
        log.info(
            "Inserted %d rows.",
            daily.load_current_nav(store, run_date, read_latest_feed(spark, data_dir)),
        )
    return store.read(CURRENT_NAV).select(*NAV_COLUMNS)


def backfill_recent(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the last ten days of prices from the latest feed and return NAV history."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY, CURRENT_NAV)
    log.info(daily.backfill_recent(store, run_date, read_latest_feed(spark, data_dir)))
    return store.read(NAV_HISTORY).select(*NAV_COLUMNS)


def reload_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Overwrite the last ten days from their snapshot files and return NAV history."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY, CURRENT_NAV)
    snapshots = scan_table(spark, data_dir, FEED_LINES)
    log.info(
        "Records per date: %s",
        daily.reload_snapshots(store, run_date, snapshots, recent_days(run_date, 10)),
    )
    return store.read(NAV_HISTORY).select(*NAV_COLUMNS)


def daily_catch_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land all daily feeds, process them as a backlog and return the current table, which starts empty."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY)
    landing_dir = new_scratch_path(spark, "feeds")
    land_downloads(read_daily_feeds(spark, data_dir), landing_dir)
    log.info(
        "Finished %d downloads.", len(backlog.catch_up(store, run_date, landing_dir))
    )
    return store.read(CURRENT_NAV).select(*NAV_COLUMNS, *PERCENTAGES)


def audit_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one audit row per daily feed download and return the audit log."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY, CURRENT_NAV, AUDIT)
    log.info(
        "Audited %d runs.",
        backlog.audit_daily_runs(store, scan_table(spark, data_dir, FEED_LINES)),
    )
    return store.read(AUDIT)


def load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the scheme table from the latest feed and return it with company names."""
    store = create_scratch_store(spark, data_dir)
    with refusal_logged():
        log.info(master.load_master(store, read_latest_feed(spark, data_dir)))
    schemes = with_company_names(store.read(SCHEMES), store.read(COMPANIES))
    return schemes.select(
        "scheme_id",
        "scheme_code",
        "scheme_name",
        "scheme_type",
        "company_id",
        "company_name",
    )


def map_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the benchmarks assigned by the keyword rules and return the mapping table."""
    store = create_scratch_store(spark, data_dir, SCHEMES, BENCHMARKS, MAPPING, AUDIT)
    with refusal_logged():
        log.info(master.map_schemes(store))
    return store.read(MAPPING)


def load_benchmarks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Register and load the two main indices, and return index history with names and tickers."""
    store = create_scratch_store(spark, data_dir, BENCHMARKS, BENCHMARK_HISTORY)
    log.info(
        benchmarks.load_benchmarks(store, run_date, table_path(data_dir, INDEX_BARS))
    )
    enriched = store.read(BENCHMARK_HISTORY).join(
        store.read(BENCHMARKS), "benchmark_id", "left"
    )
    return enriched.select(*INDEX_KEY, "benchmark_name", "ticker", "index_value")


def upsert_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's last polled quote and return index history."""
    store = create_scratch_store(spark, data_dir, BENCHMARKS, BENCHMARK_HISTORY)
    log.info(
        benchmarks.upsert_index_quotes(store, scan_table(spark, data_dir, INDEX_QUOTES))
    )
    return store.read(BENCHMARK_HISTORY).select(
        *INDEX_KEY, "index_value", "growth_from_start_pct"
    )


def reload_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild NAV history from the strictly parsed archive and return it."""
    store = create_scratch_store(spark, data_dir)
    with refusal_logged():
        log.info(archive.reload_archive(store, archive_lines(spark, data_dir)))
    return store.read(NAV_HISTORY).select(*NAV_COLUMNS)


def append_archive_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly load, which appends archive records with their scheme names, and return NAV history."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY)
    log.info(archive.append_archive_weekly(store, archive_lines(spark, data_dir)))
    return store.read(NAV_HISTORY).select(*archive.NAMED_COLUMNS)


def resume_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a strict load of the landed archive after a few files, resume it and return NAV history."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY)
    landing_dir = new_scratch_path(spark, "archive")
    land_files(scan_table(spark, data_dir, ARCHIVE_LINES), landing_dir)
    first_run_result = archive.resume_archive_load(
        store, landing_dir, files_per_step=5, max_steps=1
    )
    store = store.reopen()
    log.info(first_run_result + archive.resume_archive_load(store, landing_dir))
    return store.read(NAV_HISTORY).select(*archive.NAMED_COLUMNS)


def insert_missing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in NAV history from the archive and return the inserted rows."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY)
    inserted = archive.insert_missing_history(store, archive_lines(spark, data_dir))
    return inserted.select("nav_id", *NAV_COLUMNS)


def initial_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Bootstrap a store from the raw inputs alone and return its first benchmark comparison."""
    store = create_scratch_store(spark, data_dir)
    feed = read_latest_feed(spark, data_dir)
    raw_archive = archive_lines(spark, data_dir)
    log.info(
        "Row counts: %s",
        initial.initial_load(
            store, run_date, feed, raw_archive, table_path(data_dir, INDEX_BARS)
        ),
    )
    return daily.stored_comparison(store, run_date)


def send_archive_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly archive rows to an external database and return its history table.

    ``spark.navlake.jdbc.url`` sets the JDBC URL. A single-process session may leave it unset to use an
    embedded Derby database that is visible only to this process.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    database = Database(url) if url else Database.embedded(spark)
    lines = archive_lines(spark, data_dir)
    log.info("Sent %d rows.", archive.send_archive_to_database(spark, lines, database))
    return database.read(spark, NAV_HISTORY.name, split_by="scheme_code")
