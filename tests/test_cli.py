"""Tests that the CLI runs jobs on files and reports success or failure to a scheduler through exit codes."""

import inspect
import json

from navlake import cli
from tests.building import HEADER, record, values, write_lines


def test_cli_options_cover_all_required_job_parameters():
    for job in cli.JOBS:
        required = {
            name
            for name, param in inspect.signature(job).parameters.items()
            if param.default is param.empty
        }
        assert required <= {"spark", *cli.OPTIONS}, job.__name__


def test_load_reports_row_counts_and_rejected_load_exits_nonzero(
    spark, tmp_path, capsys
):
    store_args = ["--store", str(tmp_path / "store")]
    output_dir = str(tmp_path / "output")
    feed_path = write_lines(
        tmp_path / "archive" / "mf_3.txt", HEADER, record(1, 10, 20)
    )
    assert (
        cli.main(
            ["reload-archive", *store_args, "--archive", str(tmp_path / "archive")]
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["report"]["rows_loaded"] == 1
    assert (
        cli.main(
            [
                "load-current-nav",
                *store_args,
                "--run-date",
                "2025-08-20",
                "--feed",
                feed_path,
            ]
        )
        == 1
    )
    assert (
        cli.main(
            ["show", *store_args, "--table", "nav_history", "--output", output_dir]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir), "scheme_code nav amc_code") == [
        (1, 10, 3)
    ]
