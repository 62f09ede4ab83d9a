"""CLI entry point: ``python -m navlake <job> ...``. A scheduler runs one job at a time and checks the exit code."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from navlake import tables
from navlake.errors import InputRefused, RowCountMismatch
from navlake.plans import (
    archive,
    backlog,
    backup,
    benchmarks,
    daily,
    initial,
    maintenance,
    master,
)
from navlake.queries.catalog import QUERIES
from navlake.session import build_session
from navlake.sources.database import Database
from navlake.sources.filesystem import FileSystem
from navlake.sources.store import Store
from navlake.streaming import ingest, prices, quotes

log = logging.getLogger(__name__)

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}


def adopt(store: Store, data_dir: str) -> list[str]:
    """Initialise a store from the existing tables in a data directory, without copying them."""
    return store.adopt(data_dir).table_names()


def show(store: Store, table: tables.Table) -> DataFrame:
    """Read a table from the store."""
    return store.read(table)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    run_date: date | None = None,
    start: date | None = None,
) -> DataFrame:
    """Run a named query against a data directory."""
    query_params = inspect.signature(QUERIES[name]).parameters
    dates = {
        option: day
        for option, day in (("run_date", run_date), ("start", start))
        if day and option in query_params
    }
    return QUERIES[name](spark, data_dir, **dates)


JOBS: Sequence[Callable[..., object]] = (
    initial.initial_load,
    initial.benchmark_readiness,
    daily.daily_refresh,
    daily.daily_compare,
    daily.load_current_nav,
    daily.backfill_recent,
    daily.reload_snapshots,
    daily.stored_comparison,
    daily.stored_growth,
    backlog.catch_up,
    master.load_master,
    master.map_schemes,
    benchmarks.load_benchmarks,
    benchmarks.upsert_index_quotes,
    benchmarks.check_landed_quotes,
    benchmarks.load_landed_quotes,
    archive.reload_archive,
    archive.append_archive_weekly,
    archive.resume_archive_load,
    archive.insert_missing_history,
    archive.quarantine_archive_lines,
    archive.send_archive_to_database,
    maintenance.fill_latest_returns,
    maintenance.repair_returns_after_backfill,
    maintenance.dedupe_nav_history,
    maintenance.restore_amc_codes,
    maintenance.roll_over_current_nav,
    maintenance.publish_comparison_charts,
    maintenance.compact,
    backup.export_tables,
    backup.restore_backup,
    ingest.ingest_new_feeds,
    ingest.ingest_archive_files,
    prices.keep_nav_board,
    prices.pass_distinct_navs,
    prices.raise_move_alerts,
    quotes.keep_quote_bars,
    quotes.keep_live_comparison,
    adopt,
    show,
    query,
)

# Job parameters exposed as CLI options. Parameters not listed here keep their defaults.
OPTIONS: dict[str, dict] = {
    "store": {"help": "folder of the store; a new one starts empty"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day to take for today, as YYYY-MM-DD",
    },
    "start": {
        "type": date.fromisoformat,
        "help": "the first day to consider, as YYYY-MM-DD",
    },
    "benchmark_name": {"help": "the index that bare quote payloads belong to"},
    "feed": {"help": "landed daily feed file"},
    "quote_payload": {
        "metavar": "FILE",
        "help": "file with the polled JSON; a missing one counts as a failed poll",
    },
    "archive": {"help": "folder of mf_<code>.txt files"},
    "snapshots": {"help": "folder of dated snapshot files"},
    "bars": {"help": "Parquet or CSV file of daily index bars"},
    "quotes": {"help": "Parquet files of index polls"},
    "folder": {"help": "folder of landed files, or of the backup"},
    "feed_folder": {"help": "folder in which daily feeds land"},
    "feed_format": {
        "choices": ["text", "parquet"],
        "help": "whether feeds land as text or as captured lines",
    },
    "quote_folder": {"help": "folder in which index polls land"},
    "data_dir": {"help": "folder with one <name>.parquet per table"},
    "dates": {"type": date.fromisoformat, "nargs": "+", "help": "days to replace"},
    "days": {"type": int, "help": "number of days up to the run date"},
    "tickers": {"type": json.loads, "help": "JSON object of index names and tickers"},
    "null_tokens": {"nargs": "*", "help": "texts that stand for a missing price"},
    "max_steps": {"type": int, "help": "stop after publishing this many times"},
    "limit_pct": {"type": int, "help": "move in percent beyond which to alert"},
    "audit": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to write an audit row",
    },
    "database": {
        "metavar": "FILE",
        "help": 'local JSON file such as {"url": "jdbc:...", "properties": {"user": ...}}',
    },
    "load_id": {
        "help": "name of this load, by default a digest of its rows; a load is only ever added once"
    },
    "table": {"choices": TABLES, "metavar": "TABLE", "help": "name of a table"},
    "name": {"choices": QUERIES, "metavar": "QUERY", "help": "one of: %(choices)s"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="navlake", description="Load fund prices and compare them with benchmarks."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                flag = "--" + name.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
                )
        subparser.add_argument(
            "--output",
            help="new folder for a resulting table, which is otherwise previewed",
        )
    return parser


def _resolve_job_arguments(
    spark: SparkSession, job: Callable[..., object], options: dict
) -> dict:
    """Resolve the names and paths in ``options`` to the objects that the job expects."""

    def read_payload(path: str) -> str | None:
        fs = FileSystem(spark, path)
        return fs.read_text(path) if fs.exists(path) else None

    resolvers = {
        "store": lambda root: Store(spark, root),
        "table": TABLES.get,
        "quote_payload": read_payload,
        "database": lambda path: Database(**json.loads(Path(path).read_text())),
    }
    arguments = {
        name: resolvers[name](value) if name in resolvers else value
        for name, value in options.items()
    }
    return arguments | (
        {"spark": spark} if "spark" in inspect.signature(job).parameters else {}
    )


def _plain(report: object) -> object:
    """Recursively convert a report to dictionaries and lists for JSON serialisation."""
    if is_dataclass(report) or isinstance(report, Row):
        return _plain(report.asDict() if isinstance(report, Row) else vars(report))
    if isinstance(report, dict):
        return {str(key): _plain(value) for key, value in report.items()}
    return list(map(_plain, report)) if isinstance(report, list) else report


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its report as JSON. Return exit code 1 on invalid input or a row count mismatch."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("navlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = job(**_resolve_job_arguments(spark, job, options))
    except (InputRefused, RowCountMismatch) as exc:
        log.error("%s", exc)
        return 1
    if not isinstance(result, DataFrame):
        print(
            json.dumps(
                {"job": job.__name__, "report": _plain(result)},
                indent=2,
                default=str,
                ensure_ascii=False,
            )
        )
    elif output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
    return 0
