"""Tests for landed files, the store, backups and the database sink. The edge-case strings are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from navlake.errors import EmptyInputError, RowCountMismatch
from navlake.plans.backup import export_tables, restore_backup
from navlake.plans.benchmarks import check_landed_quotes, load_landed_quotes
from navlake.plans.maintenance import compact
from navlake.sources import text
from navlake.sources.backup import read_backup, write_backup
from navlake.sources.indices import scan_index_bars
from navlake.sources.landing import land_files
from navlake.sources.parquet import literal_rows
from navlake.sources.store import Store
from navlake.tables import (
    ARCHIVE_LINES,
    AUDIT,
    BENCHMARK_HISTORY,
    BENCHMARKS,
    MAPPING,
    NAV_HISTORY,
    PRICE,
    STORED_TABLES,
)
from tests.building import august, populate_table, make_df, record, values, write_lines
from tests.conftest import LOAD_TIME


def test_line_order_is_independent_of_input_splits(spark, tmp_path, set_option):
    files = {
        f"mf_{n}.txt": ["" if i % 3 else "é" * (i % 40) + str(i) for i in range(n)]
        for n in (1, 20, 700, 900)
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    write_lines(tmp_path / "older" / "mf_5.txt", "in a subfolder")
    set_option("spark.sql.files.maxPartitionBytes", "1500")
    set_option("spark.sql.files.openCostInBytes", "1")
    result_df = text.with_line_positions(text.scan_amc_archive(spark, str(tmp_path)))
    expected = sorted(
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    )
    assert values(result_df, "file_name line_position line_text") == expected


def test_missing_file_raises_empty_input_error(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        text.scan_feed_lines(spark, str(tmp_path / "NAVAll.txt"))


def test_landing_preserves_line_order_across_tasks(spark, tmp_path, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    columns = [
        "if(id < 3, 'b', 'a') file_name",
        "id * id line_no",
        "'\ufeff' || id line_text",
    ]
    lines_df = spark.range(999, -1, -1).selectExpr(*columns)
    expected = [("a", n - 2, f"\ufeff{n}") for n in range(3, 1000)] + [
        ("b", n + 1, f"\ufeff{n}") for n in range(3)
    ]
    for landing_dir, whole_files, file_count in (
        (tmp_path / "parts", False, 9),
        (tmp_path / "whole", True, 2),
    ):
        land_files(lines_df, str(landing_dir), whole_files=whole_files)
        assert len(landed(landing_dir)) == file_count
        for path, expected_rows in (
            (landing_dir, expected),
            (landing_dir / "a", expected[:-3]),
        ):
            result_df = text.with_line_positions(text.scan_feed_lines(spark, str(path)))
            assert (
                values(result_df, "file_name line_position line_text") == expected_rows
            )
    assert (tmp_path / "whole" / "a").read_text("utf-8-sig") == "".join(
        f"\ufeff{n}\n" for n in range(3, 1000)
    )


def landed(landing_dir):
    return sorted(
        path.name
        for path in landing_dir.iterdir()
        if not path.name.startswith(("_", "."))
    )


def test_special_file_names_round_trip_without_changing_session_conf(spark, tmp_path):
    names = [
        "mf_7_10:30.txt",
        "_NAVAll.txt",
        ".hidden",
        "",
        "%",
        "..",
        "a/b",
        "a b+c%20.txt",
        "é*[x]{y}.txt",
        "x.gz",
    ]
    names += ["mf_1.txt", "mf_1.txt.part-00001", "x._COPYING_", "k=v"]
    original_conf = spark.conf.getAll
    land_files(
        make_df(
            spark,
            ARCHIVE_LINES,
            "file_name line_no line_text",
            [(n, 1, n) for n in names],
        ),
        str(tmp_path),
    )
    assert values(
        text.scan_feed_lines(spark, str(tmp_path)), "file_name line_text"
    ) == [(n, n) for n in sorted(names)]
    archive_df = text.scan_amc_archive(spark, str(tmp_path))
    assert values(archive_df, "file_name amc_code") == [
        ("mf_1.txt", 1),
        ("mf_7_10:30.txt", 7),
    ]
    assert spark.conf.getAll == original_conf


def test_landing_prevents_overwrites_and_path_traversal(spark, tmp_path):
    def make_lines_df(name):
        return make_df(
            spark,
            ARCHIVE_LINES,
            "file_name line_no line_text",
            [(name, 9, "b"), (name, 2, "a")],
        )

    land_files(make_lines_df("mf_1.txt"), str(tmp_path / "in"))
    with pytest.raises(FileExistsError):
        land_files(make_lines_df("mf_1.txt"), str(tmp_path / "in"))
    land_files(make_lines_df("../in/mf_2.txt"), str(tmp_path / "other"))
    assert landed(tmp_path / "other") == ["%2E.%2Fin%2Fmf_2.txt"]
    assert (
        landed(tmp_path / "in") == ["mf_1.txt"]
        and (tmp_path / "in" / "mf_1.txt").read_text() == "a\nb\n"
    )


def test_scan_index_bars_applies_schema(spark, tmp_path):
    bars_path = write_lines(
        tmp_path / "bars.csv",
        "seq,ticker,bar_date,close_value,adj_close",
        "1,^X,2025-08-01,10.5,9",
    )
    assert values(
        scan_index_bars(spark, bars_path), "seq ticker bar_date close_value"
    ) == [(1, "^X", "2025-08-01", 10.5)]


def test_raw_quote_load_tolerates_empty_and_malformed_payloads(store, tmp_path):
    quotes_dir = tmp_path / "some quotes"
    assert check_landed_quotes(store, str(quotes_dir)).count() == 0
    populate_table(store, BENCHMARKS, "benchmark_id benchmark_name", [(4, "NIFTY 50")])
    write_lines(
        quotes_dir / "20250819T100000" / "a.json", '{"data":', '[{"lastPrice": 12.5}]}'
    )
    write_lines(quotes_dir / "20250818T100000" / "a.json", "<html>")
    write_lines(quotes_dir / "empty.json")
    assert values(
        check_landed_quotes(store, str(quotes_dir)),
        "status fetched_at benchmark_id index_value",
    ) == [
        ("empty", None, 4, None),
        ("ok", datetime(2025, 8, 19, 10), 4, 12.5),
        ("unusable", datetime(2025, 8, 18, 10), 4, None),
    ]
    load_landed_quotes(store, str(quotes_dir))
    assert values(store.read(BENCHMARK_HISTORY), "index_date index_value") == [
        (august(18), None),
        (august(19), 12.5),
    ]


def test_replace_dates_supersedes_only_given_dates_in_earlier_writes(store):
    old_date = date(2023, 1, 5)
    populate_table(
        store,
        NAV_HISTORY,
        "scheme_code nav_date",
        [(1, old_date), (1, august(1)), (2, august(1)), (1, august(2))],
    )
    with store.publish():
        batch_df = make_df(
            store.spark,
            NAV_HISTORY,
            "scheme_code nav_date",
            [(3, august(1)), (3, august(2))],
        )
        store.replace_dates(NAV_HISTORY, batch_df, [august(1)])
    populate_table(store, NAV_HISTORY, "scheme_code nav_date", [(4, august(1))])
    expected = [
        (old_date, 1),
        (august(1), 3),
        (august(1), 4),
        (august(2), 1),
        (august(2), 3),
    ]

    def read_history(**date_filters):
        return values(
            store.reopen().read(NAV_HISTORY, **date_filters), "nav_date scheme_code"
        )

    assert read_history() == expected
    assert read_history(dates=[old_date, august(1)]) == expected[:3]
    assert read_history(since=august(2)) == expected[3:]
    assert read_history(dates=[]) == []
    before_compaction = values(
        store.read(NAV_HISTORY), "nav_id nav_date scheme_code created_at"
    )
    compact(store, NAV_HISTORY)
    assert len(store.folders(NAV_HISTORY)) == 1
    assert (
        values(store.read(NAV_HISTORY), "nav_id nav_date scheme_code created_at")
        == before_compaction
    )


def test_append_assigns_increasing_ids_in_arrival_order(store, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    populate_table(
        store,
        NAV_HISTORY,
        "nav_id scheme_code nav_date nav",
        [(2**40, 1, august(1), 0)],
    )
    versions_df = store.spark.range(500, 0, -1).selectExpr(
        "1 scheme_code", "DATE'2025-08-01' nav_date", "id nav", "id line"
    )
    with store.publish():
        store.append(NAV_HISTORY, versions_df, arrival=["line"])
    ids, navs, timestamps = zip(
        *values(store.read(NAV_HISTORY), "nav_id nav created_at")
    )
    assert len(set(ids)) == 501
    assert navs == tuple(range(501))
    assert timestamps == (None, *[LOAD_TIME] * 500)


def test_failed_job_rolls_back_all_writes(store):
    populate_table(store, MAPPING, "scheme_code benchmark_id", [(1, 1)])
    with pytest.raises(ZeroDivisionError), store.publish():
        store.replace(MAPPING, store.read(MAPPING).limit(0))
        populate_table(store, AUDIT, "table_name", [("lost",)])
        raise ZeroDivisionError
    for reader in (store, store.reopen()):
        assert values(reader.read(MAPPING), "scheme_code") == [(1,)]
        assert reader.table_names() == [MAPPING.name]


def test_second_concurrent_writer_is_rejected(store):
    second_writer = store.reopen()
    populate_table(store, MAPPING, "scheme_code", [(1,)])
    with pytest.raises(FileExistsError):
        populate_table(second_writer, MAPPING, "scheme_code", [(2,)])
    assert values(store.reopen().read(MAPPING), "scheme_code") == [(1,)]


def test_backup_round_trip_preserves_values(spark, tmp_path):
    strings = [
        "a\r\nb",
        "\r",
        "a\nb",
        " x ",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        "é,बचत",
        "﻿x",
        "null",
        "text",
        None,
    ]
    doubles = [0.1 + 0.2, 1e-300, -1.7e308, float("inf"), None, 5e-324, 1.0] * 2
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (n, *pair, "-999999.9999", date(1, 1, 1), timestamp)
        for n, pair in enumerate(zip(strings, doubles))
    ]
    schema = {
        "n": "bigint",
        "text": "string",
        "x": "double",
        "nav": PRICE,
        "day": "date",
        "time": "timestamp_ntz",
    }
    source_df = literal_rows(spark, schema, rows).select(
        "text", "n", "x", "nav", "day", "time"
    )
    write_backup(source_df.repartition(3), str(tmp_path), "odd")
    restored_df, exported_count = read_backup(spark, str(tmp_path), "odd")
    assert (restored_df.dtypes, exported_count) == (source_df.dtypes, len(rows))
    assert restored_df.orderBy("n").collect() == source_df.orderBy("n").collect()


def test_restore_preserves_added_columns_and_rejects_row_count_mismatch(
    store, tmp_path
):
    columns = "nav_id scheme_code nav_date day_return_pct scheme_name"
    backup_dir = tmp_path / "backup"
    rows = [(5, 1, august(1), 0.25, "A"), (9, 1, august(2), None, None)]
    populate_table(store, NAV_HISTORY, columns, rows)
    expected_counts = {table.name: 0 for table in STORED_TABLES} | {NAV_HISTORY.name: 2}
    assert export_tables(store, str(backup_dir)) == expected_counts
    restored_store = Store(store.spark, str(tmp_path / "restored"))
    assert restore_backup(restored_store, str(backup_dir)) == expected_counts

    (part_file,) = (backup_dir / "data" / NAV_HISTORY.name).glob("*.csv")
    write_lines(
        part_file.with_name("extra.csv"), *part_file.read_text().splitlines()[:2]
    )
    with pytest.raises(RowCountMismatch):
        restore_backup(restored_store, str(backup_dir))
    assert values(restored_store.reopen().read(NAV_HISTORY), columns) == rows
