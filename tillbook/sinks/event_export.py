"""Globally sorted export of the event log."""

from pyspark.sql import DataFrame

from tillbook.functions.times import epoch_seconds
from tillbook.operators.ordering import with_global_row_number
from tillbook.sinks.files import write_csv
from tillbook.storage import paths

_TIE_BREAKERS = ["session_id", "event_type", "page", "device_type"]


def export_events(events: DataFrame, output_path: str) -> DataFrame:
    """Write all events sorted by user and timestamp, numbered from 1, and return the exported rows.

    Timestamps are converted to Unix seconds. Files are written in parallel and are globally sorted when
    read in name order. The sort key includes every column, so the export does not depend on input order.
    """
    paths.check_no_input_overlap(events, output_path)
    numbered_df = with_global_row_number(
        events, ["user_id", "timestamp", *_TIE_BREAKERS]
    )
    seconds = epoch_seconds("timestamp").cast("string").alias("epoch_seconds")
    export_df = numbered_df.select("position", "user_id", seconds, *_TIE_BREAKERS)
    write_csv(export_df, output_path)
    return export_df
