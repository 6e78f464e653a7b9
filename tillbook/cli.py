"""Command-line interface. Exits with 0 on success, 1 on an error or failed check, and 2 on invalid usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillbook.catalog import all_queries
from tillbook.plans.batch import READERS, read_inputs, run_batch
from tillbook.plans.launcher import launch
from tillbook.plans.reconcile import reconcile
from tillbook.reports.published import REPORTS
from tillbook.session import build_session
from tillbook.sinks.files import write_parquet
from tillbook.sources.csv_folders import import_uploads
from tillbook.sources.manifest import build_folder_manifest
from tillbook.sources.staging import stage_uploads
from tillbook.storage import paths

log = logging.getLogger("tillbook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a dedicated Spark session, stopping the session even if the command fails."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = dict(setting.split("=", 1) for setting in options.conf)
        with build_session(
            f"tillbook {options.command}", options.master, settings
        ) as spark:
            return options.run(spark, options)
    except Exception:
        log.exception("The %s command failed", options.command)
        return 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler as ``run`` on the parsed options."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Sales and web-shop reporting."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--sales", required=True, help="file or folder with the sales"
    )
    io_parser.add_argument(
        "--events", required=True, help="file or folder with the events"
    )
    io_parser.add_argument(
        "--output", required=True, help="folder of the published reports"
    )
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format", choices=READERS, default="csv", help="form of both inputs"
    )
    run_time_parser = argparse.ArgumentParser(add_help=False)
    run_time_parser.add_argument(
        "--run-time", type=int, help="Unix seconds for the summary; by default now"
    )
    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--rows", type=int, default=20, help="number of rows to print"
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("report", _report, io_parser, format_parser, run_time_parser)
    launch_parser = add_command("launch", _launch, io_parser, run_time_parser)
    launch_parser.add_argument(
        "--staging", required=True, help="shared folder that collects the files"
    )
    stage_parser = add_command("stage", _stage)
    stage_parser.add_argument("source", help="file or folder that was delivered")
    stage_parser.add_argument(
        "destination", help="shared folder that collects the dataset's files"
    )
    add_command("reconcile", _reconcile, io_parser, format_parser)
    add_command("manifest", _manifest, display_parser).add_argument("folder")
    show_parser = add_command("show", _show, display_parser)
    show_parser.add_argument("report", choices=[report.name for report in REPORTS])
    show_parser.add_argument(
        "--output", required=True, help="folder of the published reports"
    )
    query_parser = add_command("query", _query, display_parser)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the four Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="folder for what the query itself stores or publishes"
    )
    query_parser.add_argument(
        "--save", help="folder to which the result is written as Parquet"
    )
    return parser


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the daily sales, device and summary reports."""
    run_batch(
        spark,
        options.sales,
        options.events,
        options.output,
        options.run_time,
        options.format,
    )
    return 0


def _launch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Add newly delivered CSV files to shared storage, and publish the reports of all files there."""
    sources = options.sales, options.events
    for source in sources:
        for destination in (options.staging, options.output):
            paths.check_no_overlap(spark, source, destination)
    uploads = [import_uploads(spark, source) for source in sources]
    launch(*uploads, options.staging, options.output, options.run_time).show(
        truncate=False
    )
    return 0


def _stage(spark: SparkSession, options: argparse.Namespace) -> int:
    """Add CSV files to shared storage, replacing files of the same name and keeping the others."""
    stage_uploads(
        import_uploads(spark, options.source), options.destination, [options.source]
    )
    return 0


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the published reports against the inputs and each other."""
    sales_df, events_df = read_inputs(
        spark, options.sales, options.events, options.format
    )
    checks = reconcile(sales_df, events_df, options.output).collect()
    for name, expected, actual, ok in checks:
        print(
            f"{'ok' if ok else 'FAILED':6} {name}: expected {expected}, found {actual}"
        )
    return 0 if all(check.ok for check in checks) else 1


def _manifest(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the CSV files in a folder with their sizes and record counts."""
    build_folder_manifest(spark, options.folder).orderBy("file_name").show(
        options.rows, truncate=False
    )
    return 0


def _show(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print a published report."""
    (report,) = (report for report in REPORTS if report.name == options.report)
    report.read(spark, options.output).show(options.rows, truncate=False)
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query on a data folder."""
    query = all_queries()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    if options.output and not accepts_output_dir:
        raise ValueError(
            f"{options.name} stores nothing itself; use --save to keep its result"
        )
    if options.save:
        paths.check_no_overlap(spark, options.data, options.save)
    result_df = query(
        spark,
        options.data,
        **({"output_dir": options.output} if accepts_output_dir else {}),
    )
    (write_parquet(result_df, options.save) if options.save else result_df).show(
        options.rows
    )
    return 0
