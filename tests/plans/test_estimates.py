"""Estimates from sketches and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from roadwatch.plain_sql import load_sql
from roadwatch.plans.quality.delivery import run_approx_flooding_ids
from roadwatch.plans.sections.usage import run_approx_section_speed_quantiles
from roadwatch.plans.speeding.oversight import sample_fines_for_audit
from roadwatch.plans.traffic.volumes import run_approx_distinct_vehicles
from roadwatch.sources.tables import read_reports
from roadwatch.streaming.dashboards import run_stream_approx_active_vehicles
from tests.support import query, collect_sorted_rows

REPORTS_SUBQUERY = f"({load_sql('complete_reports')})"


@pytest.fixture(params=["large_data", "messy_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result, data_dir, sql):
    estimates = {row[:-1]: row[-1] for row in collect_sorted_rows(result)}
    exact = {row[:-1]: row[-1] for row in query(data_dir, sql).fetchall()}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact.items()
    )


def test_approx_distinct_vehicles_per_highway_hour_and_total(spark, data_dir):
    sql = f"""
        SELECT xway, floor(time_s / 3600)::INT AS hour_no, count(DISTINCT vid)
        FROM {REPORTS_SUBQUERY} GROUP BY CUBE (xway, hour_no)"""
    assert_close_counts(run_approx_distinct_vehicles(spark, data_dir), data_dir, sql)


def test_approx_active_vehicles_per_sliding_window(spark, data_dir):
    sql = f"""
        SELECT xway, (floor(time_s / 300)::BIGINT - back) * 300, count(DISTINCT vid)
        FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {REPORTS_SUBQUERY}) GROUP BY ALL"""
    assert_close_counts(
        run_stream_approx_active_vehicles(spark, data_dir), data_dir, sql
    )


def test_approx_flooding_ids_finds_heavy_hitters(spark, data_dir):
    sql = "SELECT delivery_no, vid FROM position_reports WHERE vid IS NOT NULL"
    counts = Counter(query(data_dir, sql).fetchall())
    delivery_sizes = Counter(delivery_no for delivery_no, _ in counts.elements())
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_approx_flooding_ids(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count > 0.01 * delivery_sizes[key[0]]
    } <= heavy_hitters.keys()
    for key, (n_rows, estimate) in heavy_hitters.items():
        assert n_rows == delivery_sizes[key[0]]
        assert counts[key] >= 0.005 * n_rows
        assert abs(estimate - counts[key]) <= math.ceil(0.0025 * n_rows)


def test_approx_section_speed_quantiles(spark, data_dir):
    speeds = defaultdict(list)
    sql = f"SELECT xway, avg_spd FROM ({load_sql('section_speeds')}) WHERE time2 > time1 ORDER BY 2"
    for xway, speed in query(data_dir, sql).fetchall():
        speeds[xway].append(speed)
        speeds[None].append(speed)
    result = collect_sorted_rows(run_approx_section_speed_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        xway: len(v) for xway, v in speeds.items()
    }
    for xway, n, *estimates in result:
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert speeds[xway][min_rank - 1] <= estimate <= speeds[xway][max_rank - 1]


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(spark, data_dir):
    fines = query(
        data_dir, f"SELECT DISTINCT * FROM {REPORTS_SUBQUERY} WHERE spd > 90"
    ).df()
    reports = read_reports(spark, data_dir)
    sample = sample_fines_for_audit(reports).toPandas()

    n_fines = fines.groupby("xway").size()
    assert sample.groupby("xway").report_id.nunique().equals(-(-n_fines // 20))
    assert (sample.n_fines == sample.xway.map(n_fines)).all()
    assert len(sample.merge(fines)) == len(sample)
    assert abs((sample.spd > 100).mean() - (fines.spd > 100).mean()) < 2 / math.sqrt(
        len(sample)
    )

    sampled_ids = set(sample.report_id)
    assert (
        set(sample_fines_for_audit(reports.repartition(5, "pos")).toPandas().report_id)
        == sampled_ids
    )
    assert (
        set(sample_fines_for_audit(reports, seed=1).toPandas().report_id) != sampled_ids
    )
