"""Tests for track compression, repair and separation against known ground truth."""

import random

import numpy as np
import pytest

from roadwatch.operators.slicing import SLICE_ROWS_SETTING
from roadwatch.plans.offences.findings import (
    diff_findings_after_repair,
    detect_shared_id_findings,
)
from roadwatch.plans.tracks.compression import track_compression
from roadwatch.plans.tracks.repair import repair_tracks
from roadwatch.plans.tracks.separation import separate_shared_ids
from roadwatch.sources.tables import read_reports
from tests.support import archive, assert_rows, temporary_conf

TRACK_KEY = ["vid", "xway", "dir"]


def make_clean_track(
    vid, cruise=60, start_s=0, start_m=76_000, direction=0, n_reports=24
):
    """Generate fault-free reports for one synthetic vehicle."""
    rng = random.Random(f"{vid} {cruise} {start_s}")
    reports, pos, spd = [], start_m, cruise
    for step in range(n_reports):
        time_s = start_s + 30 * step
        values = {
            "time_s": time_s,
            "received_s": time_s,
            "pos": pos,
            "seg": pos // 1609,
        }
        reports.append({"vid": vid, "dir": direction, "spd": spd, **values})
        prev_spd, spd = spd, cruise + rng.randint(-3, 3)
        pos += (1 - 2 * direction) * round(
            (prev_spd + spd) / 2 / 2.23694 * 30 + rng.gauss(0, 5)
        )
    return reports


def reference_simplified_point_count(times, positions):
    """Count the points kept by greedily adding the max-error point until no error exceeds 100 m."""
    retained_indices = sorted({0, len(times) - 1})
    while (
        errors := abs(
            np.interp(times, times[retained_indices], positions[retained_indices])
            - positions
        )
    ).max() > 100:
        retained_indices = sorted([*retained_indices, errors.argmax()])
    return len(retained_indices)


@pytest.mark.parametrize(
    "data, slice_rows", [("small_data", 40), ("messy_data", 50_000)]
)
def test_compression_bounds_point_count_and_position_error(
    spark, request, data, slice_rows
):
    reports = read_reports(spark, request.getfixturevalue(data))
    with (
        temporary_conf(spark, SLICE_ROWS_SETTING, str(slice_rows)),
        temporary_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "17"),
    ):
        compressed = track_compression(reports).toPandas().sort_values("time_s")
    assert_rows(
        track_compression(reports.repartition(3)), compressed.itertuples(index=False)
    )
    points = reports.toPandas().groupby([*TRACK_KEY, "time_s"]).pos.min().reset_index()
    assert len(compressed.drop_duplicates().merge(points)) == len(compressed)

    n_reference_points = 0
    compressed_tracks = compressed.groupby(TRACK_KEY)
    for key, track in points.groupby(TRACK_KEY):
        times = track.time_s.to_numpy()
        positions = track.pos.to_numpy()
        retained = compressed_tracks.get_group(key)
        assert {times[0], times[-1]} <= set(retained.time_s)
        assert (
            abs(np.interp(times, retained.time_s, retained.pos) - positions).max()
            <= 100 + 1e-6
        )
        n_reference_points += reference_simplified_point_count(times, positions)
    assert len(compressed) <= 1.05 * n_reference_points


def test_repair_fixes_each_fault_type_and_preserves_valid_values(spark):
    ground_truth = [
        make_clean_track(vid, cruise=50 + vid, direction=vid % 2) for vid in range(30)
    ]
    # Synthetic faults, keyed by (vid, report index): values that override the ground truth.
    faults = {
        (0, 5): {"pos": 2**32 + ground_truth[0][5]["pos"]},
        (1, 5): {"pos": ground_truth[1][5]["pos"] - 9000},
        (8, 23): {"pos": -1},
        (2, 7): {"spd": 255},
        (3, 7): {"seg": -1},
        **{(4, n): {"pos": ground_truth[4][9]["pos"]} for n in range(10, 15)},
        **{(5, n): {"time_s": ground_truth[5][9]["time_s"]} for n in range(10, 24)},
        **{
            (6, n): {"time_s": ground_truth[6][n]["time_s"] + 30 * 86_400}
            for n in range(24)
        },
        **{(7, n): {"spd": round(0.8 * ground_truth[7][n]["spd"])} for n in range(24)},
    }
    report_keys = [(vid, n) for vid in range(30) for n in range(24)]
    corrupted = archive(
        spark,
        [ground_truth[vid][n] | faults.get((vid, n), {}) for vid, n in report_keys],
    )
    repaired = repair_tracks(corrupted).orderBy("report_id").collect()
    for report, (vid, n) in zip(repaired, report_keys, strict=True):
        expected = ground_truth[vid][n]
        assert report.repaired == ",".join(faults.get((vid, n), {}))
        assert report.time_s == expected["time_s"] and report.seg == expected["seg"]
        assert abs(report.pos - expected["pos"]) <= 30
        assert abs(report.spd - expected["spd"]) <= (6 if vid == 2 else 1)


def count_impossible_steps(reports):
    """Count steps over 500 m off the distance implied by speed and time, excluding vid 0."""
    points = (
        reports.where("vid != 0 AND dir < 2")
        .toPandas()
        .sort_values(["time_s", "report_id"])
    )
    deltas = points.groupby(TRACK_KEY)[["time_s", "pos", "spd"]].diff()
    expected_m = (points.spd - deltas.spd / 2) / 2.23694 * deltas.time_s
    exceeds_tolerance = (deltas.pos * (1 - 2 * points.dir) - expected_m).abs() > 500
    return (
        exceeds_tolerance & (deltas.time_s.between(20, 40) | (deltas.time_s == 0))
    ).sum()


def test_repair_removes_most_impossible_steps_from_realistic_traffic(
    spark, medium_data
):
    reports = read_reports(spark, medium_data)
    assert (
        count_impossible_steps(repair_tracks(reports))
        < count_impossible_steps(reports) / 2
    )


def test_repair_removes_false_fine_and_detects_missed_fines(spark):
    compliant_reports = [
        report
        for vid in range(1, 9)
        for report in make_clean_track(vid, cruise=50, start_m=0)
    ]
    compliant_reports[5]["spd"] = 255
    understated_reports = [
        r | {"spd": round(0.8 * r["spd"])}
        for r in make_clean_track(9, cruise=100, start_m=0)
    ]
    changes = diff_findings_after_repair(
        archive(spark, compliant_reports + understated_reports)
    )
    assert_rows(
        changes.groupBy("kind", "vid", "n_before", "n_after").count(),
        [("speed", 1, 1, 0, 1), ("speed", 9, 0, 1, 24)],
    )


def test_separates_units_with_shared_id_despite_missing_reports(spark):
    rng = random.Random(0)
    unit_tracks = [
        make_clean_track(
            0,
            rng.randint(40, 100),
            rng.randrange(300),
            rng.randrange(70_000, 90_000),
            n % 2,
        )
        for n in range(30)
    ]
    labeled_reports = [
        (n, report)
        for n, track in enumerate(unit_tracks)
        for report in track
        if rng.random() > 0.05
    ]
    labeled_reports += labeled_reports[:10] + [
        (30, report) for report in make_clean_track(7)
    ]
    separated = separate_shared_ids(
        archive(spark, [report for _, report in labeled_reports])
    )
    rows = separated.orderBy("report_id").collect()
    assignments = {
        (n, row.unit_id) for (n, _), row in zip(labeled_reports, rows, strict=True)
    }
    assert len(assignments) == len({unit_id for _, unit_id in assignments}) == 31
    assert {(row.vid, row.is_shared, row.unit_id == 7) for row in rows} == {
        (0, True, False),
        (7, False, True),
    }


def test_separation_detects_fine_masked_by_shared_id(spark):
    fast_track = make_clean_track(0, cruise=80)
    slow_track = make_clean_track(0, cruise=30, start_s=11, start_m=83_000)
    findings = detect_shared_id_findings(archive(spark, fast_track + slow_track))
    assert_rows(
        findings.select("kind", "vid", "unit_id"), [("section", 0, -2), ("exit", 0, -2)]
    )


def test_repair_and_separation_preserve_anomalous_reports(spark, messy_data):
    reports = read_reports(spark, messy_data)
    n_distinct = (
        reports.drop("report_id", "received_s", "delivery_no").distinct().count()
    )
    assert len(repair_tracks(reports).dropna().collect()) == n_distinct
    assert (
        len(separate_shared_ids(reports).dropna().collect())
        == reports.distinct().count()
    )
