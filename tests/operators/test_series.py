"""Series operations match a sequential loop over each key, regardless of how keys are sliced."""

from itertools import accumulate, groupby

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadwatch.operators import slicing
from roadwatch.operators.series import Series
from roadwatch.operators.totals import first_of, max_of, last_of, row_count, sum_of
from tests.support import assert_rows, frame, get_physical_plan, temporary_conf

SCHEMA = "key INT, t INT, value INT"
ROWS = [
    *((1, t, t // 7 % 3) for t in range(-20, 40)),
    *[(1, 5, 9)] * 3,
    *((2, t, 4) for t in range(30)),
    (3, 0, 1),
]
SKEWED_ROWS = [*ROWS, *[(1, 10, 1)] * 40]


def per_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def expected_neighbours(rows):
    for group in per_key(rows):
        values = [None, None, *(value for _, _, value in group), None]
        for index, row in enumerate(group):
            yield (*row, values[index + 1], values[index], values[index + 3])


def runs(rows):
    for group in per_key(rows):
        for run_no, (_, run_rows) in enumerate(
            groupby(group, key=lambda row: row[2]), start=1
        ):
            times = [t for _, t, _ in run_rows]
            yield group[0][0], run_no, times[0], times[-1], len(times)


def find_equal_value_runs(series):
    return series.with_previous("value").runs(
        F.col("value") == F.col("prev_value"),
        first=first_of("t"),
        last=last_of("t"),
        n=row_count(),
    )


@pytest.fixture(
    scope="module",
    params=[(ROWS, 1000), (ROWS, 4), (SKEWED_ROWS, 1)],
    ids=["uncut", "sliced", "flood in slices of one row"],
)
def case(request, spark):
    rows, slice_rows = request.param
    with temporary_conf(spark, slicing.SLICE_ROWS_SETTING, str(slice_rows)):
        series = Series.of(frame(spark, rows, SCHEMA), ["key"], ["t", "value"], reach=2)
    assert series.is_sliced == (slice_rows < 1000)
    return series, rows


def test_lag_and_lead_values(case):
    series, rows = case
    assert_rows(
        series.with_history("value").with_next("value").rows, expected_neighbours(rows)
    )


def test_running_and_final_totals(case):
    series, rows = case
    expected = []
    for group in per_key(rows):
        values = [value for _, _, value in group]
        for row, running_sum, running_max in zip(
            group, accumulate(values), accumulate(values, max)
        ):
            expected.append((*row, running_sum, sum(values), running_max, max(values)))
    assert_rows(series.running(total=sum_of("value"), top=max_of("value")), expected)


def test_runs_are_merged_and_numbered_across_slices(case):
    series, rows = case
    assert_rows(find_equal_value_runs(series), runs(rows))


@pytest.mark.parametrize("rows", [ROWS, SKEWED_ROWS], ids=["few repeats", "flood"])
def test_lag_and_lead_values_after_deduplication(spark, tiny_slices, rows):
    series = Series.of_distinct(
        frame(spark, rows, SCHEMA), ["key"], ["t", "value"], reach=2
    )
    assert_rows(
        series.with_history("value").with_next("value").rows,
        expected_neighbours(set(rows)),
    )


@settings(max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 1), st.integers(-9, 9), st.integers(0, 1)), min_size=20
    ),
    slice_rows=st.integers(1, 5),
)
def test_runs_of_arbitrary_rows(spark, rows, slice_rows):
    with temporary_conf(spark, slicing.SLICE_ROWS_SETTING, str(slice_rows)):
        series = Series.of(frame(spark, rows, SCHEMA), ["key"], ["t", "value"])
    assert_rows(find_equal_value_runs(series), runs(rows))


def make_hot_key_df(spark, time_col):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000 + 1)
    return spark.range(150_000).select(key.alias("key"), time_col.alias("t"))


@pytest.mark.parametrize("time", ["id", "7"], ids=["distinct rows", "copies"])
def test_sparse_sampling_splits_hot_key_into_bounded_slices(spark, time):
    df = make_hot_key_df(spark, F.expr(time))
    with temporary_conf(spark, slicing.SLICE_ROWS_SETTING, "2000"):
        series = Series.of(df, ["key"], ["t"])
    slice_sizes = series.frame.groupBy(*series.partition).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 4000
    by_time_delta = (
        series.with_previous("t")
        .rows.filter("key = 0")
        .groupBy(F.col("t") - F.col("prev_t"))
    )
    assert_rows(by_time_delta.count(), [(None, 1), (3 if time == "id" else 0, 49_999)])


def test_slice_size_grows_when_max_slices_would_be_exceeded(spark, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICES", 10)
    with temporary_conf(spark, slicing.SLICE_ROWS_SETTING, "100"):
        boundaries = slicing.find_slice_boundaries(
            make_hot_key_df(spark, F.col("id")), ["key"], ["t"], reach=1
        )
    assert 7 <= boundaries.longest <= 13


def test_plan_has_no_join_without_hot_keys(spark):
    series = Series.of(frame(spark, ROWS, SCHEMA), ["key"], ["t"])
    assert "Join" not in get_physical_plan(series.with_previous("value").rows)
