"""Join operators match the results of a brute-force nested loop join."""

import random

import pytest
from pyspark.sql import functions as F

from roadwatch.operators.joins import (
    as_of_join,
    interval_join,
    lookup_join,
    proximity_join,
)
from tests.messy_data import INT_MAX, INT_MIN, LONG_MAX, LONG_MIN
from tests.support import (
    assert_rows,
    frame,
    get_physical_plan,
    collect_sorted_rows,
    temporary_conf,
)


def test_lookup_join_broadcasts_only_small_tables(spark, no_broadcasts):
    df = spark.range(10)
    assert "Broadcast" not in get_physical_plan(lookup_join(df, spark.range(1), ["id"]))
    with temporary_conf(spark, "spark.roadwatch.broadcastRows", "1"):
        assert "Broadcast" in get_physical_plan(lookup_join(df, spark.range(1), ["id"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(
    spark, tiny_slices, no_broadcasts, how
):
    join_key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 3 != 0, F.col("id"))
    df = spark.range(120, numPartitions=8).withColumn("key", join_key)
    lookup_df = frame(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (4, "e")],
        "key INT, v STRING",
    )
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined)
    assert_rows(joined, collect_sorted_rows(df.join(lookup_df, "key", how)))


def test_as_of_join_selects_latest_version_and_breaks_ties_by_greatest_value(spark):
    events = frame(
        spark, [(1, 9), (1, 10), (1, 25), (1, 25), (2, 50)], "key INT, t INT"
    )
    changes = [(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 20, 3, None), (3, 0, 4, "c")]
    versions = frame(spark, changes, "key INT, since INT, id INT, name STRING")
    joined = as_of_join(events, versions, ["key"], "t", "since")
    nulls = (None, None, None)
    assert_rows(
        joined,
        [
            (1, 9, *nulls),
            (1, 10, 10, 2, "b"),
            *[(1, 25, 20, 3, None)] * 2,
            (2, 50, *nulls),
        ],
    )


def test_interval_join_with_varying_interval_lengths(spark):
    rng = random.Random(0)
    points = [(rng.randrange(2), rng.randint(-700, 700)) for _ in range(300)]
    points += [(0, INT_MIN), (0, INT_MAX), (0, None), (None, 0)]
    intervals = [(0, INT_MIN, INT_MAX), (0, 5, 4), (1, INT_MAX, INT_MAX)]
    for length in [0, 1, 15, 16, 17, 255, 256, 4095, 4096, 10**6] * 3:
        key, start = rng.choice(points[:300])
        intervals += [(key, start, start + length), (key, start - length, start)]
    joined = interval_join(
        frame(spark, points, "key INT, t INT"),
        frame(spark, intervals, "key INT, first INT, last INT"),
        ["key"],
        "t",
        ("first", "last"),
        cell_bits=0,
    )
    expected = [
        (key, t, first, last)
        for key, t in points
        for interval_key, first, last in intervals
        if key == interval_key and t is not None and first <= t <= last
    ]
    assert_rows(joined, expected)


@pytest.mark.parametrize("dense_rows", [256, 1])
def test_proximity_join_across_cell_boundaries_and_at_range_limits(
    spark, monkeypatch, dense_rows
):
    monkeypatch.setattr("roadwatch.operators.joins.DENSE_CELL_ROWS", dense_rows)
    rng = random.Random(0)
    points = [
        (rng.randrange(2), rng.randint(-20, 20), rng.randint(-99, 99))
        for _ in range(200)
    ]
    points += [(0, 0, LONG_MAX), (0, 3, LONG_MAX - 10), (0, 0, LONG_MIN)]
    df = frame(spark, points, "key INT, t INT, x BIGINT")
    pairs = proximity_join(df, df, ["key"], {"t": 3, "x": 10})
    expected = [
        (*a, *b[1:])
        for a in points
        for b in points
        if a[0] == b[0] and abs(a[1] - b[1]) <= 3 and abs(a[2] - b[2]) <= 10
    ]
    assert_rows(pairs.select("key", "a.t", "a.x", "b.t", "b.x"), expected)
