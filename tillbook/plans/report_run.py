"""Report pipeline that publishes daily sales, then device activity, then the summary of both."""

import logging
import time
from collections.abc import Callable
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.caching import cached
from tillbook.reports.definitions import daily_sales, aggregate_device_counts, summary
from tillbook.reports.published import (
    DEVICE_REPORT,
    REPORTS,
    SALES_REPORT,
    SUMMARY_REPORT,
    Report,
)
from tillbook.session import sql_defaults
from tillbook.storage import paths

log = logging.getLogger(__name__)

# Allow AQE to coalesce the partitions of a cached report.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class RunStoppedError(RuntimeError):
    """Raised when a run stops before all reports are published. Rerunning restores consistent output."""


class ReportRun:
    """A three-phase report run, driven step by step from a notebook or by ``run_reports``.

    Each input is aggregated once. The sales and device reports stay cached for the summary until the
    run is closed. Input record counts are derived from them to avoid another scan.
    """

    def __init__(self, output_dir: str, run_time: int | None = None):
        self.output_dir = output_dir
        self.run_time = int(time.time()) if run_time is None else run_time
        self.daily: DataFrame | None = None
        self.devices: DataFrame | None = None
        self._caches = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def close(self) -> None:
        """Release the cached reports."""
        self._caches.close()

    def publish_sales(self, sales: DataFrame) -> DataFrame:
        """Publish the daily sales report and return the published data."""
        self.daily = self._keep(daily_sales(sales))
        return self._publish(SALES_REPORT, self.daily, "transaction_count")

    def publish_devices(self, events: DataFrame) -> DataFrame:
        """Publish the device report and return the published data."""
        self.devices = self._keep(aggregate_device_counts(events))
        return self._publish(DEVICE_REPORT, self.devices, "event_count")

    def publish_summary(self) -> DataFrame:
        """Publish the summary of this run's sales and device reports and return the published data."""
        if self.daily is None or self.devices is None:
            raise RuntimeError(
                "Publish the sales and device reports before their summary"
            )
        metrics = summary(self.daily, self.devices, self.run_time)
        return SUMMARY_REPORT.publish(metrics, self.output_dir)

    def protect(self, df: DataFrame) -> None:
        """Fail fast if publishing any report would overwrite an input of ``df``."""
        paths.check_no_input_overlap(
            df, *[report.folder(self.output_dir) for report in REPORTS]
        )

    def _keep(self, df: DataFrame) -> DataFrame:
        self.protect(df)
        with sql_defaults(df.sparkSession, _CACHE_COALESCE_SETTINGS):
            return self._caches.enter_context(cached(df))

    def _publish(self, report: Report, df: DataFrame, count_column: str) -> DataFrame:
        published_df = report.publish(df, self.output_dir)
        if log.isEnabledFor(logging.INFO):
            (record_count,) = df.agg(F.sum(count_column)).first()
            log.info(
                "Loaded %d records into %s",
                record_count or 0,
                report.folder(self.output_dir),
            )
        return published_df


def run_reports(
    sales: DataFrame,
    events: DataFrame,
    output_dir: str,
    run_time: int | None = None,
    stop_after: Callable[[Report], bool] = lambda report: False,
) -> DataFrame:
    """Publish the three reports in order and return the published summary.

    Each report overwrites its own folder, so an interrupted run leaves a mix of old and new reports,
    and a rerun needs no cleanup. ``stop_after`` is called between phases so an operator can stop the
    run while every report is readable. If it returns true, ``RunStoppedError`` is raised.
    """
    with ReportRun(output_dir, run_time) as run:
        run.protect(events)
        phases = [
            (SALES_REPORT, run.publish_sales, sales),
            (DEVICE_REPORT, run.publish_devices, events),
        ]
        for report, publish, input_df in phases:
            publish(input_df)
            if stop_after(report):
                raise RunStoppedError(f"Stopped after publishing {report.name}")
        return run.publish_summary()
