"""Queries that run data quality checks on the stored tables, or repair and backup jobs on a scratch store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from navlake.analytics import quality, schemes
from navlake.operators import master, returns
from navlake.operators.archive import archive_records
from navlake.operators.merge import union_batches
from navlake.plans import archive, backup, maintenance
from navlake.queries.trial import (
    RUN_DATE,
    archive_lines,
    read_latest_feed,
    log,
    create_scratch_store,
)
from navlake.session import new_scratch_path
from navlake.sources.parquet import scan_table, scan_tables
from navlake.tables import (
    AUDIT,
    BENCHMARK_HISTORY,
    BENCHMARKS,
    COMPANIES,
    CURRENT_NAV,
    MAPPING,
    NAV_COLUMNS,
    NAV_HISTORY,
    NAV_KEY,
    PERCENTAGES,
    QUARANTINE,
    SCHEMES,
    STORED_TABLES,
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table and flag empty tables."""
    return quality.table_row_counts(
        {table.name: scan_table(spark, data_dir, table) for table in STORED_TABLES}
    )


def records_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, schemes and fund houses per date and overall, to detect incomplete or duplicate loads."""
    return quality.records_per_date(scan_table(spark, data_dir, NAV_HISTORY))


def approx_active_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of priced schemes per fund house and month, with subtotals."""
    return quality.active_schemes(scan_table(spark, data_dir, NAV_HISTORY))


def latest_nav_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the NAV date for which a daily run would populate returns and the index level."""
    return returns.latest_nav_date(scan_table(spark, data_dir, CURRENT_NAV), run_date)


def integrity_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report key, id and price constraint violations across the stored tables."""
    input_dfs = scan_tables(
        spark,
        data_dir,
        NAV_HISTORY,
        CURRENT_NAV,
        SCHEMES,
        COMPANIES,
        MAPPING,
        BENCHMARKS,
    )
    return quality.integrity_report(*input_dfs, run_date)


def reconcile_archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile NAV history against the archive and return missing, extra and mismatched prices."""
    return quality.reconcile(
        archive_records(archive_lines(spark, data_dir)),
        scan_table(spark, data_dir, NAV_HISTORY),
    )


def scheme_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schemes that a master data reload from the latest feed would add, remove or update."""
    feed_schemes_df = master.extract_schemes(
        master.parse_master_entries(read_latest_feed(spark, data_dir))
    )
    return schemes.master_changes(
        feed_schemes_df, *scan_tables(spark, data_dir, SCHEMES, COMPANIES)
    )


def nav_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a scheme has no valid NAV."""
    return quality.nav_gaps(
        *scan_tables(spark, data_dir, NAV_HISTORY, BENCHMARK_HISTORY)
    )


def nav_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous NAV jumps, distinguishing one-day spikes from level shifts."""
    return quality.nav_jumps(scan_table(spark, data_dir, NAV_HISTORY))


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale feeds by finding five or more consecutive identical NAVs."""
    return quality.frozen_prices(scan_table(spark, data_dir, NAV_HISTORY))


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NAV history ingestion lag per fund house and month, to help size the backfill lookback window."""
    return quality.load_delays(scan_table(spark, data_dir, NAV_HISTORY))


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit log per job and day, showing days without runs and runs that loaded no rows."""
    return quality.audit_summary(scan_table(spark, data_dir, AUDIT))


def fill_latest_returns(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Populate the latest date's returns in NAV history, copy them to the current NAV table and return that table."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY, CURRENT_NAV)
    log.info("Filled %s.", maintenance.fill_latest_returns(store, run_date))
    return store.read(CURRENT_NAV).select("nav_id", *NAV_KEY, "nav", *PERCENTAGES)


def repair_returns_after_backfill(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recompute the returns invalidated by a backfill from the latest feed and report their old and new values."""
    store = create_scratch_store(spark, data_dir, NAV_HISTORY)
    return maintenance.repair_returns_after_backfill(
        store, run_date, read_latest_feed(spark, data_dir)
    )


def dedupe_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate NAV history by key and return the retained rows."""
    deduped_df = maintenance.dedupe_nav_history(
        create_scratch_store(spark, data_dir, NAV_HISTORY)
    )
    return deduped_df.select("nav_id", *NAV_COLUMNS, "versions", "conflicting")


def restore_amc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that lack a valid AMC code, with the code assigned by the repair job."""
    return maintenance.restore_amc_codes(
        create_scratch_store(spark, data_dir, NAV_HISTORY)
    )


def roll_over_current_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the current NAV table to each scheme's latest row without data loss and return both NAV tables."""
    tables = (CURRENT_NAV, NAV_HISTORY)
    store = create_scratch_store(spark, data_dir, *tables)
    log.info(maintenance.roll_over_current_nav(store))
    return union_batches(
        *(
            store.read(t).select(lit(t.name).alias("table_name"), *NAV_COLUMNS)
            for t in tables
        )
    )


def quarantine_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the record-like archive lines rejected by the strict load and return them with the reason."""
    store = create_scratch_store(spark, data_dir)
    archive.quarantine_archive_lines(store, archive_lines(spark, data_dir))
    return store.read(QUARANTINE)


def export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the stored tables and return the header and record count of each table's exported files."""
    backup_dir = new_scratch_path(spark, "backup")
    backup.export_tables(
        create_scratch_store(spark, data_dir, *STORED_TABLES), backup_dir
    )
    return backup.describe_backup(spark, backup_dir)


def restore_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and restore the stored tables, then return each restored scheme with its history row count and NAV sum."""
    backup_dir = new_scratch_path(spark, "backup")
    restored_store = create_scratch_store(spark, data_dir)
    backup.export_tables(
        create_scratch_store(spark, data_dir, *STORED_TABLES), backup_dir
    )
    log.info("Restored rows: %s", backup.restore_backup(restored_store, backup_dir))
    totals_df = (
        restored_store.read(NAV_HISTORY)
        .groupBy("scheme_code")
        .agg(count("*").alias("history_rows"), F.sum("nav").alias("nav_sum"))
    )
    summary_df = (
        restored_store.read(SCHEMES)
        .join(totals_df, "scheme_code", "left")
        .fillna({"history_rows": 0})
    )
    return summary_df.select(*SCHEMES.columns, "history_rows", "nav_sum")
