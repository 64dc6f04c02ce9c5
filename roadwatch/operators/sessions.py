"""Sessionization: split each key's rows wherever the time between them exceeds a gap threshold.

Rows within the threshold of each other always share a session, so they are pre-aggregated before
the shuffle into one *span* per key and time bucket, and only the spans are sorted. Regardless of
its row count, a key contributes at most one span per bucket to the window: 20 per hour for a
three-minute gap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.measures import floor_div, seconds_between
from roadwatch.operators.totals import (
    Aggregate,
    max_of,
    min_of,
    merge_agg_exprs,
    row_agg_exprs,
)


def session_aggregates(**aggs: Aggregate) -> dict[str, Aggregate]:
    """Prepend the session start (``time1``) and end (``time2``) aggregates to ``aggs``."""
    return {"time1": min_of("time_s"), "time2": max_of("time_s"), **aggs}


def build_time_spans(
    rows: DataFrame, keys: Sequence[str], gap_s: int, **aggs: Aggregate
) -> DataFrame:
    """Aggregate rows by ``time_s`` into ``time1`` to ``time2`` spans with no gap over ``gap_s``."""
    time_bucket = floor_div("time_s", gap_s + 1).alias("_slot")
    return (
        rows.groupBy(*keys, time_bucket)
        .agg(*row_agg_exprs(session_aggregates(**aggs)))
        .drop("_slot")
    )


def assign_session_numbers(
    spans: DataFrame, keys: Sequence[str], gap_s: int
) -> DataFrame:
    """Add ``session_no`` to spans, which may overlap or be nested."""
    window = Window.partitionBy(*keys).orderBy("time1")
    prev_max_end = F.max("time2").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        seconds_between(prev_max_end, "time1") <= gap_s, 0
    ).otherwise(1)
    flagged_spans = spans.withColumn("_opens", new_session_flag)
    return flagged_spans.withColumn("session_no", F.sum("_opens").over(window)).drop(
        "_opens"
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_s: int, **aggs: Aggregate
) -> DataFrame:
    """Merge spans into one row per session. Sessions are spans too and can be merged again later."""
    grouped = assign_session_numbers(spans, keys, gap_s).groupBy(*keys, "session_no")
    return grouped.agg(*merge_agg_exprs(session_aggregates(**aggs))).drop("session_no")


def sessions(
    rows: DataFrame, keys: Sequence[str], gap_s: int, **aggs: Aggregate
) -> DataFrame:
    """Return one row per session with the keys, ``time1``, ``time2`` and the aggregates.

    A gap of exactly ``gap_s`` seconds does not split a session.
    """
    return merge_spans(build_time_spans(rows, keys, gap_s, **aggs), keys, gap_s, **aggs)
