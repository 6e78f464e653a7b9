"""SparkSession creation and configuration helpers. The library also works with any existing session."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving the master and executor sizes to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        # Wrap once per item, because each thread needs its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sql_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``sql_settings``, but only for keys that are not already set in the session."""
    unset_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return sql_settings(spark, unset_settings)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def estimate_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that targets ``rows_per_task`` and is large enough to use all cores."""
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def limit_shuffle_partitions(
    spark: SparkSession, required_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily cap shuffle partitions at the larger of ``required_partitions`` and default parallelism.

    Use this where Spark cannot coalesce shuffle partitions itself.
    """
    max_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    return sql_settings(
        spark,
        {_SHUFFLE_PARTITIONS: str(min(max_partitions, get_shuffle_partitions(spark)))},
    )
