"""Interactive report run that lets an analyst preview the input and output of each phase."""

from pyspark.sql import DataFrame

from tillbook.operators.ordering import top_n
from tillbook.operators.reshape import union_with_label
from tillbook.plans.report_run import ReportRun
from tillbook.reports.published import DEVICE_REPORT, SALES_REPORT, Report
from tillbook.storage.scratch import checkpoint

INPUT_PREVIEW_ROWS = 5
REPORT_PREVIEW_ROWS = 20


def run_sales_phase(
    run: ReportRun, sales: DataFrame, num_rows: int = REPORT_PREVIEW_ROWS
) -> DataFrame:
    """Preview the sales input, publish the full sales report, then show and return its first rows."""
    _show_input("sales", sales)
    run.publish_sales(sales)
    return _show_report(SALES_REPORT, run.daily, num_rows)


def run_device_phase(
    run: ReportRun, events: DataFrame, num_rows: int = REPORT_PREVIEW_ROWS
) -> DataFrame:
    """Preview the events input, publish the full device report, then show and return its first rows."""
    _show_input("events", events)
    run.publish_devices(events)
    return _show_report(DEVICE_REPORT, run.devices, num_rows)


def run_summary_phase(run: ReportRun) -> DataFrame:
    """Publish, show and return the summary of the sales and device phases."""
    summary = run.publish_summary()
    summary.show(truncate=False)
    return summary


def run_all_phases(
    sales: DataFrame,
    events: DataFrame,
    output_dir: str,
    num_rows: int = REPORT_PREVIEW_ROWS,
) -> DataFrame:
    """Run all phases and return the sales and device previews, labelled by ``report``."""
    with ReportRun(output_dir) as run:
        previews = {
            SALES_REPORT.name: run_sales_phase(run, sales, num_rows),
            DEVICE_REPORT.name: run_device_phase(run, events, num_rows),
        }
        run_summary_phase(run)
    return union_with_label("report", previews)


def _show_input(name: str, df: DataFrame) -> None:
    print(f"{df.count()} rows of {name}, for example:")
    df.show(INPUT_PREVIEW_ROWS)


def _show_report(report: Report, report_df: DataFrame, num_rows: int) -> DataFrame:
    # Checkpoint so the preview does not rescan the input after the run's cache is released.
    preview = checkpoint(top_n(report_df, report.order(), num_rows))
    preview.show(num_rows)
    return preview
