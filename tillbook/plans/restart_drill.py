"""Recovery drill that shows the partial output of an interrupted run and that a restart repairs it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.operators.reshape import from_rows
from tillbook.plans.reconcile import read_published_totals
from tillbook.plans.report_run import RunStoppedError, run_reports
from tillbook.reports.published import SALES_REPORT
from tillbook.session import map_concurrently
from tillbook.sources.uploads import Version, read_records

log = logging.getLogger(__name__)

_METRIC_COLUMNS = [
    "sales_records",
    "sales_quantity",
    "event_records",
    "summary_quantity",
    "summary_events",
]


def run_restart_drill(
    sales_uploads: DataFrame, event_uploads: DataFrame, output_dir: str
) -> DataFrame:
    """Run the reports three times into one folder and return the published totals after each run.

    Run 1 uses the first version of each file. Run 2 uses the current versions and stops after the
    sales report, leaving the reports inconsistent. Run 3 is the restart.
    """
    spark = sales_uploads.sparkSession

    def read_inputs(version: Version) -> list[DataFrame]:
        sources = [(sales_uploads, schemas.SALES), (event_uploads, schemas.EVENTS)]
        return map_concurrently(
            spark, lambda source: read_records(*source, version), sources
        )

    def run_attempt(
        run_no: int, sales: DataFrame, events: DataFrame, stop_early: bool = False
    ) -> tuple:
        completed = True
        try:
            run_reports(
                sales,
                events,
                output_dir,
                stop_after=lambda report: stop_early and report is SALES_REPORT,
            )
        except RunStoppedError as exc:
            log.warning("Run %d did not complete: %s", run_no, exc)
            completed = False
        # Collect the totals now, because the next run overwrites the files.
        totals = read_published_totals(spark, output_dir)
        return (
            run_no,
            completed,
            *totals.select(
                [F.col(name).cast("long") for name in _METRIC_COLUMNS]
            ).first(),
        )

    current_inputs = read_inputs("current")
    results = [
        run_attempt(1, *read_inputs("first")),
        run_attempt(2, *current_inputs, stop_early=True),
        run_attempt(3, *current_inputs),
    ]
    metrics_ddl = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    return from_rows(spark, results, f"run_no int, completed boolean, {metrics_ddl}")
