"""Convert feed times to timestamps for Spark's windows and watermarks.

A device's clock can be a month ahead, so reported times are not a reliable measure of progress.
The watermark is derived from arrival time instead, and applied to each report's due time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.measures import wide
from roadwatch.schema import MIN_TIME_S

EVENT_TIME = "event_time"
_ARRIVAL_TIME = "arrival_time"

# The watermark starts at the epoch and drops rows at or before it, so shift all times past it.
_SHIFT_S = 1 - MIN_TIME_S


def with_event_time(
    reports: DataFrame, delay_s: int, due_s: Column | str, only: Column | None = None
) -> DataFrame:
    """Add ``due_s`` as :data:`EVENT_TIME`, with a watermark ``delay_s`` behind ``received_s``.

    Rows that fail the ``only`` predicate are filtered out, but still advance the watermark.
    """
    with_arrival_time = reports.withColumn(
        _ARRIVAL_TIME, _to_shifted_timestamp("received_s")
    )
    watermarked = with_arrival_time.withWatermark(
        _ARRIVAL_TIME, f"{delay_s + 1} seconds"
    )
    if only is not None:
        # The arrival time check is never true, but it blocks predicate pushdown past the watermark.
        watermarked = watermarked.filter(only | (F.unix_seconds(_ARRIVAL_TIME) < 0))
    event_time = _to_shifted_timestamp(due_s).alias(
        EVENT_TIME, metadata=watermarked.schema[_ARRIVAL_TIME].metadata
    )
    return watermarked.select(*reports.columns, event_time)


def due_time_or_fallback(due_s: Column, delay_s: int, fallback_s: Column) -> Column:
    """Return ``due_s``, or ``fallback_s`` if the watermark may have passed it before arrival."""
    return F.when(due_s >= wide("received_s") - delay_s, due_s).otherwise(fallback_s)


def event_seconds() -> Column:
    """Convert :data:`EVENT_TIME` back to feed time in seconds."""
    return F.unix_seconds(EVENT_TIME) - _SHIFT_S


def _to_shifted_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(wide(seconds) + _SHIFT_S)
