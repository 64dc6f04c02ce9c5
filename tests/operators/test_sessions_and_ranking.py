"""Test boundary cases for sessionization, top-N ranking and percentiles."""

from pyspark.sql import functions as F

from roadwatch.operators.ranking import (
    median,
    percentile,
    cumulative_histogram,
    top_n_per_group,
)
from roadwatch.operators.sessions import merge_spans, sessions
from roadwatch.operators.totals import row_count
from tests.support import assert_rows, frame, get_physical_plan


def test_session_splits_only_when_gap_exceeds_limit(spark):
    df = frame(
        spark, [(1, t) for t in (-21, -11, -1, -1, 9, 20, 30)], "key INT, time_s INT"
    )
    assert_rows(
        sessions(df, ["key"], 10, n=row_count()), [(1, -21, 9, 5), (1, 20, 30, 2)]
    )


def test_nested_spans_merge_into_enclosing_span(spark):
    spans = [
        (1, 0, 100),
        (1, 0, 1),
        (1, 5, 6),
        (1, 90, 91),
        (1, 110, 110),
        (1, 121, 125),
    ]
    merged = merge_spans(
        frame(spark, spans, "key INT, time1 INT, time2 INT"), ["key"], 10
    )
    assert_rows(merged, [(1, 0, 110), (1, 121, 125)])


def test_percentiles_use_nearest_rank_method(spark):
    values = (
        [(1, v) for v in range(1, 101)] + [(2, 7)] + [(3, 1), (3, 1), (3, 1), (3, 9)]
    )
    histogram = cumulative_histogram(
        frame(spark, values, "key INT, v INT"), ["key"], "v"
    )
    result = histogram.groupBy("key").agg(
        percentile("v", 55), percentile("v", 76), median("v")
    )
    assert_rows(result, [(1, 55, 76, 50.5), (2, 7, 7, 7.0), (3, 1, 9, 1.0)])


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
