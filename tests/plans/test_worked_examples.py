"""Small test cases with hand-computed results, covering boundary conditions and tie-breaking."""

import pytest

from roadwatch.catalog import discover_jobs
from tests.messy_data import write_tables
from tests.support import (
    DEFAULT_REPORT,
    assert_rows,
    make_segment_crossing_reports,
    fill_report_defaults,
    make_stopped_reports,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named job on the given reports and additional tables."""

    def run_job(name, reports=(), **tables):
        data_dir = write_tables(
            tmp_path, position_reports=fill_report_defaults(reports), **tables
        )
        return discover_jobs()[name](spark, data_dir)

    return run_job


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def stop(start_s, **overrides):
    """Build reports for a stop that triggers an alert and ends 90 seconds after ``start_s``."""
    return make_stopped_reports(range(start_s, start_s + 120, 30), **overrides)


ZONE_COLUMNS = "zone_id xway dir segs from_s to_s limit_mph"
VEHICLE_RECORD_COLUMNS = "record_id vid valid_from_s plate vehicle_class fleet_id"


def test_posted_limit_fines(run):
    reports = table(
        "time_s seg dir spd",
        *[
            (99, 10, 0, 55),
            (99, 10, 0, 56),
            (100, 10, 0, 41),
            (200, 10, 0, 41),
            (150, 10, 1, 41),
        ],
        *[(0, 11, 0, 90), (0, 11, 0, 91), (0, 12, 0, 91)],
    )
    zones = table(
        ZONE_COLUMNS,
        *[(7, 0, None, [10, 10], 100, 200, 40), (3, 0, 0, [None, 10], 100, 200, 40)],
        *[(1, 0, None, [10], 0, None, 70), (2, 0, None, [], 0, None, 5)],
    )
    segments = table("xway seg limit_mph", (0, 10, 55), (0, 11, None))
    fines = run("posted_limit_fines", reports, work_zones=zones, road_segments=segments)
    expected = [(2, 55, None), (3, 40, 3), (5, 40, 7), (7, 90, None), (8, 90, None)]
    assert_rows(fines.select("report_id", "limit_mph", "zone_id"), expected)


def test_work_zone_exit_fines(run):
    def make_visit(vid, speeds, start_s=0, exit_seg=20):
        times = range(start_s, 999, 30)
        segs = [10] * len(speeds) + [exit_seg]
        return table("vid time_s seg spd", *zip([vid] * 9, times, segs, [*speeds, 0]))

    reports = [
        *make_visit(1, [41] * 5),
        *make_visit(2, [41, 41, 41, 41, 40]),
        *make_visit(3, [99] * 4),
    ]
    reports += [
        *make_visit(4, [50] * 5, start_s=150, exit_seg=10),
        *make_visit(5, [99] * 6, exit_seg=10),
    ]
    zones = table(ZONE_COLUMNS, (1, 0, None, [11, 10], 0, 300, 40))
    fines = run("work_zone_exit_fines", reports, work_zones=zones)
    assert_rows(
        fines, [(1, 0, 150, 1, 0, 0, 41, 5, 40), (1, 150, 300, 4, 0, 0, 50, 5, 40)]
    )


def test_section_crossing_speeds(run):
    reports = table(
        "vid dir time_s pos",
        *[(1, 0, 0, 83_168), (1, 0, 20, 84_168), (1, 0, 200, 91_713)],
        *[(2, 0, 0, 83_168), (2, 0, 20, 84_168), (2, 0, 201, 91_713)],
        *[(3, 0, 0, 83_668), (3, 0, 100, 92_000)],
        *[(4, 1, 0, 91_813), (4, 1, 40, 91_413), (4, 1, 140, 83_668)],
    )
    assert_rows(
        run("section_crossing_speeds", reports).drop("xway", "dir"),
        [
            (1, 200, 10.0, 200.0, 8045 / 190 * 2.23694),
            (4, 140, 10.0, 140.0, 8045 / 130 * 2.23694),
        ],
    )


def test_collision_pairs(run):
    reports = [*stop(0, vid=5, pos=1000), *stop(90, vid=2, pos=1050, seg=11)]
    reports += [
        *stop(0, vid=3, pos=949),
        *stop(181, vid=4, pos=1050),
        *stop(0, pos=1000, dir=1),
    ]
    assert_rows(run("collision_pairs", reports), [(0, 0, 2, 90, 1050, 5, 0, 1000, 0)])


def test_patrol_alert_match(run):
    reports = [*stop(0, vid=1), *stop(30, vid=3, seg=11), *stop(30, vid=2, seg=11)]
    calls = table(
        "call_id time_s vid xway dir seg",
        *[(1, 690, 1, 0, 0, 10), (2, 691, 1, 0, None, 10), (3, 0, None, 0, 0, 9)],
        *[(4, 100, 3, 0, 0, 12), (5, 100, 1, 0, 1, 10), (6, 100, 1, 0, 0, None)],
    )
    matched = [
        (1, 3, 1, 0, 600),
        (2, 2, 2, 30, 571),
        (3, 1, 1, 0, -90),
        (4, 2, 3, 30, -20),
    ]
    assert_rows(
        run("patrol_alert_match", reports, patrol_calls=calls).drop("finding"),
        [*matched, (5, 0, None, None, None), (6, 0, None, None, None)],
    )


def test_accident_traffic_impact(run):
    traffic = table(
        "vid time_s seg spd",
        *[
            (2, 399, 10, 99),
            (2, 400, 10, 60),
            (2, 999, 8, 70),
            (2, 1000, 9, 10),
            (3, 1090, 10, 20),
        ],
        *[(3, 1090, 10, 30), (4, 1091, 10, 99), (5, 1050, 7, 99), (5, 1050, 11, 99)],
        (1, 900, 9, 9),
    )
    impact = run(
        "accident_traffic_impact", [*stop(1000), *stop(0, vid=6, dir=1), *traffic]
    )
    metrics = impact.select("vid", "spd_before", "spd_during", "n_vehicles")
    assert_rows(metrics, [(1, 65.0, 20.0, 2), (6, None, None, 0)])


def test_accident_hotspots(run):
    reports = []
    for seg, n_stops, n_vehicles in [
        (1, 5, 19),
        (2, 1, 20),
        (3, 2, 40),
        (4, 1, 20),
        (5, 1, 21),
    ]:
        vids = range(100 * seg, 100 * seg + n_vehicles)
        reports += [{"vid": vid, "seg": seg} for vid in vids]
        reports += [
            report for vid in vids[:n_stops] for report in stop(0, vid=vid, seg=seg)
        ]
    ranked = run("accident_hotspots", reports).select(
        "rank_no", "seg", "stops_per_1000"
    )
    assert_rows(ranked, [(1, 3, 50.0), (2, 2, 50.0), (3, 4, 50.0)])


def test_congestion_clusters(run):
    cells = [
        (-1, 11, [34, 35, 35]),
        (0, 10, [0] * 3),
        (599, 9, [0] * 3),
        (600, 7, [0] * 3),
    ]
    cells += [(599, 8, [35] * 3), (600, 8, [0] * 2)]
    reports = [
        {"time_s": time_s, "seg": seg, "vid": seg + n, "spd": spd}
        for time_s, seg, speeds in cells
        for n, spd in enumerate(speeds)
    ]
    clusters = run("congestion_clusters", reports).drop("xway", "dir")
    assert_rows(clusters, [(-1, 11, 1, 9, 11, 3, 5), (2, 7, 2, 7, 7, 1, 3)])


def test_fleet_scorecard(run):
    records = table(
        VEHICLE_RECORD_COLUMNS,
        *[(n, 1, valid_from_s, "", "", n) for n, valid_from_s in enumerate((0, 0, 60))],
    )
    reports = table(
        "time_s pos spd",
        *[(-20, 0, 99), (0, 500, 91), (40, 4100, 51), (60, 4000, 12), (101, 5000, 90)],
        (131, 8601, 0),
    )
    scores = run("fleet_scorecard", reports, vehicle_records=records)
    assert_rows(scores, [(1, 1, 2, 1, 4100, 1), (2, 1, 3, 0, 100, 0)])


def test_wrong_way_runs(run):
    reports = table(
        "vid dir time_s pos",
        *[
            (1, 0, 0, 9000),
            (1, 0, 20, 8950),
            (1, 0, 60, 5350),
            (1, 0, 90, 5000),
            (1, 0, 120, 4951),
        ],
        *[
            (2, 1, 0, 0),
            (2, 1, 30, 100),
            (2, 1, 60, 200),
            (2, 1, 101, 300),
            (2, 1, 131, 400),
        ],
        *[(3, 2, 30 * n, -100 * n) for n in range(5)],
    )
    assert_rows(run("wrong_way_runs", reports * 2), [(1, 0, 0, 0, 90, 3, 4000)])


def test_vehicle_history(run):
    # The license plates are synthetic.
    records = table(
        VEHICLE_RECORD_COLUMNS,
        *[(1, 1, 0, "XX", "car", None), (2, 1, 0, "ab-1 ä", "car", None)],
        *[(3, 1, 10, "AB1ä", "car", None), (4, 1, 20, "AB1ä", "Car", None)],
        (5, 1, 30, "- ", None, 7),
    )
    assert_rows(
        run("vehicle_history", vehicle_records=records).drop("vid"),
        [
            (0, 20, "AB1ä", "car", None),
            (20, 30, "AB1ä", "Car", None),
            (30, None, None, None, 7),
        ],
    )


def test_findings_after_corrections(run):
    reports = [*stop(0), {"vid": 2, "spd": 95}, {"vid": 3, "spd": 95}]
    reports += make_segment_crossing_reports(
        (0, 30, 60, 90), segs=(52, 53, 54, 55), vid=4
    )
    [recovered_report] = make_segment_crossing_reports([120], [56], vid=4)
    changes = [(2, True, {}), (5, True, {}), (5, False, {"vid": 2, "spd": 99})]
    changes += [(6, False, {"vid": 3, "spd": 90}), (77, False, recovered_report)]
    corrections = [
        {
            **DEFAULT_REPORT,
            **fields,
            "correction_id": correction_id,
            "report_id": report_id,
            "is_delete": is_delete,
        }
        for correction_id, (report_id, is_delete, fields) in enumerate(changes)
    ]
    findings = run(
        "findings_after_corrections", reports, report_corrections=corrections
    )
    assert_rows(
        findings.drop("xway", "dir"),
        [
            ("accident", 1, 0, 90, 1, 0),
            ("speed", 3, 0, 0, 1, 0),
            ("section", 4, 0, 120, 0, 1),
        ],
    )


def test_drifting_stops(run):
    def make_zero_speed_reports(vid, times, positions):
        return table("vid spd time_s pos", *zip([vid] * 4, [0] * 4, times, positions))

    reports = make_zero_speed_reports(1, (0, 180, 210, 240), (0, 20, 40, 30))
    reports += make_zero_speed_reports(2, (0, 181, 210, 240), (0, 1, 2, 3))
    reports += make_zero_speed_reports(3, (0, 30, 60, 90), (0, 21, 22, 23)) + stop(
        0, vid=4
    )
    assert_rows(run("drifting_stops", reports), [(0, 240, 1, 0, 0, 0, 40, 4)])


def test_section_control_effect(run):
    reports = []
    for vid, speeds, gap_s in [
        (1, (70, 60, 61), 180),
        (2, (60, 50, 70), 1),
        (3, (9, 9, 9), 181),
    ]:
        reports += make_segment_crossing_reports(
            range(0, 150, 30), vid=vid, spd=speeds[1]
        )
        reports += table(
            "vid time_s spd", (vid, -gap_s, speeds[0]), (vid, 120 + gap_s, speeds[2])
        )
    assert_rows(
        run("section_control_effect", reports), [(0, 0, 2, 65.0, 55.0, 65.5, 1, 1, 1)]
    )
