"""Tests for the report run, reconciliation checks and the CLI."""

import logging
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    EVENTS_HEADER,
    SALES_HEADER,
    at,
    get_final_plan,
    upload,
    make_uploads_df,
)
from tillbook import cli
from tillbook.plans.batch import read_inputs
from tillbook.plans.launcher import launch
from tillbook.plans.reconcile import reconcile
from tillbook.plans.report_run import ReportRun, RunStoppedError, run_reports
from tillbook.reports.definitions import summary
from tillbook.reports.published import SALES_REPORT
from tillbook.sources.manifest import build_folder_manifest
from tillbook.storage.paths import OverlapError

EXPECTED = {
    "daily_sales_summary": [
        "date,region,total_quantity,total_revenue,transaction_count",
        "2024-01-01,North,5,12.5,2",
        "2024-01-02,East,1,0.13,1",
    ],
    "device_analysis": [
        "device_type,event_type,event_count,unique_users,unique_sessions",
        "pad,buy,1,1,1",
        "phone,view,2,2,1",
    ],
    "summary_report": [
        "metric,value",
        "total_sales_quantity,6",
        "total_sales_revenue,12.63",
        "total_user_events,3",
        "total_unique_users,3",
        "processing_timestamp,42",
    ],
}


@pytest.fixture
def folder(tmp_path):
    files = {
        "sales": [
            SALES_HEADER,
            "2024-01-02,East,p,1,0.125,r",
            "2024-01-01,North,p,2,2.5,r",
            "2024-01-01,North,p,3,2.5,r",
        ],
        "events": [
            EVENTS_HEADER,
            "07,view,,/,s,phone",
            "007,view,,/,s,phone",
            "07,buy,,/,s,pad",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.csv").write_text("\r\n".join(lines))
    return tmp_path


@pytest.fixture
def inputs(spark, folder):
    return read_inputs(spark, f"{folder}/sales", f"{folder}/events", "uniform-csv")


def published(folder):
    return {
        path.parent.name: path.read_text().splitlines()
        for path in folder.glob("out/*/*.csv")
    }


def make_path_args(folder):
    return [
        "--sales",
        f"{folder}/sales",
        "--events",
        f"{folder}/events",
        "--output",
        f"{folder}/out",
    ]


def command(spark, *args):
    options = cli.build_parser().parse_args(args)
    return options.run(spark, options)


def get_failed_checks(sales, events, folder):
    return {
        row.check_name
        for row in reconcile(sales, events, f"{folder}/out").collect()
        if not row.ok
    }


def test_run_publishes_three_reports_and_logs_record_counts(inputs, folder, caplog):
    with caplog.at_level(logging.INFO, "tillbook"):
        run_reports(*inputs, f"{folder}/out", run_time=42)
    assert published(folder) == EXPECTED
    assert caplog.text.count("Loaded 3 records") == 2


def test_summary_reuses_cached_reports_until_run_is_closed(inputs, folder):
    with ReportRun(f"{folder}/out") as run:
        with pytest.raises(RuntimeError):
            run.publish_summary()
        run.publish_sales(inputs[0])
        run.publish_devices(inputs[1])
        assert "InMemoryTableScan" in get_final_plan(summary(run.daily, run.devices))
    assert (
        not run.daily.storageLevel.useMemory and not run.devices.storageLevel.useMemory
    )


def test_reconcile_detects_interrupted_run_and_passes_after_rerun(inputs, folder):
    run_reports(*inputs, f"{folder}/out")
    assert get_failed_checks(*inputs, folder) == set()

    doubled_inputs = [df.union(df) for df in inputs]
    with pytest.raises(RunStoppedError):
        run_reports(
            *doubled_inputs,
            f"{folder}/out",
            stop_after=lambda report: report is SALES_REPORT,
        )
    reports_before = published(folder)
    assert get_failed_checks(*doubled_inputs, folder) == {
        "event_rows",
        "summary_quantity",
        "summary_revenue",
    }
    assert published(folder) == reports_before

    run_reports(*doubled_inputs, f"{folder}/out")
    assert get_failed_checks(*doubled_inputs, folder) == set()
    assert len(list(folder.glob("out/*/*.csv"))) == 3


def test_unpublished_reports_fail_reconciliation(inputs, folder):
    with pytest.raises(RunStoppedError):
        run_reports(*inputs, f"{folder}/out", stop_after=lambda report: True)
    assert get_failed_checks(*inputs, folder) == {
        "event_rows",
        "summary_quantity",
        "summary_revenue",
    }


def test_nothing_is_published_when_output_overlaps_input(spark, folder):
    overlapping_dir = folder / "out" / "summary_report"
    overlapping_dir.mkdir(parents=True)
    (overlapping_dir / "events.csv").write_text(EVENTS_HEADER)
    with pytest.raises(OverlapError):
        command(
            spark, "report", *make_path_args(folder), "--events", str(overlapping_dir)
        )
    assert published(folder) == {"summary_report": [EVENTS_HEADER]}


def test_launch_is_idempotent(spark, folder, capsys):
    options = [
        *make_path_args(folder),
        "--staging",
        f"{folder}/data",
        "--run-time",
        "42",
    ]
    for _ in range(2):
        assert command(spark, "launch", *options) == 0
        assert published(folder) == EXPECTED
    capsys.readouterr()
    command(spark, "manifest", f"{folder}/data/sales")
    command(spark, "show", "summary_report", "--output", f"{folder}/out")
    stdout = capsys.readouterr().out
    assert "sales.csv" in stdout and "12.63" in stdout


def test_launcher_lists_every_staged_file(spark, tmp_path):
    events = make_uploads_df(
        spark, *(upload(f"{i}.csv", at(0), [EVENTS_HEADER]) for i in range(149))
    )
    sales = make_uploads_df(spark, upload("last.csv", at(0), [SALES_HEADER]))
    launch(sales, events, f"{tmp_path}/data", f"{tmp_path}/out")
    part_files = sorted(tmp_path.glob("out/listings/staged/*.csv"))
    entries = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert len(entries) == 150 and entries[-1].startswith("sales,last.csv,")


def test_staging_corrected_file_overwrites_previous_version(spark, folder):
    staging_dir = f"{folder}/data"
    command(spark, "stage", f"{folder}/sales", staging_dir)
    (folder / "sales" / "sales.csv").write_text("")
    command(spark, "stage", f"{folder}/sales", staging_dir)
    assert build_folder_manifest(spark, staging_dir).drop("size_bytes").collect() == [
        ("sales.csv", 0)
    ]
    with pytest.raises(OverlapError):
        command(spark, "stage", f"{folder}/sales", str(folder))


def test_reconcile_command_fails_on_corrupted_report(spark, folder, capsys):
    options = [*make_path_args(folder), "--format", "uniform-csv"]
    command(spark, "report", *options)
    assert command(spark, "reconcile", *options) == 0
    (folder / "out" / "device_analysis" / "part-extra.csv").write_text(
        "\n".join(EXPECTED["device_analysis"])
    )
    assert command(spark, "reconcile", *options) == 1
    assert "FAILED summary_users" in capsys.readouterr().out


def test_query_command_saves_result(spark, data_dirs, tmp_path):
    assert (
        command(
            spark,
            "query",
            "row_count",
            "--data",
            data_dirs["empty"],
            "--save",
            str(tmp_path),
        )
        == 0
    )
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        ("events", 0),
        ("sales", 0),
    ]


@pytest.mark.parametrize(
    ("sales", "exit_code", "reports"), [("sales", 0, EXPECTED), ("missing", 1, {})]
)
def test_cli_exit_code_and_output_reflect_run_status(folder, sales, exit_code, reports):
    session_args = ["--master", "local[2]", "--conf", "spark.ui.enabled=false"]
    report_args = [
        "report",
        *make_path_args(folder),
        "--sales",
        f"{folder}/{sales}",
        "--run-time",
        "42",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "tillbook", *session_args, *report_args],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == exit_code, result.stderr
    assert published(folder) == reports
    assert ("total_sales_revenue" in result.stdout) == (exit_code == 0)
