"""Tests that jobs with complex distributed plans match simple sequential algorithms."""

import heapq
import math
import random
from collections import defaultdict

from roadwatch.plans.sections.configured import compute_multi_section_fines
from roadwatch.plans.sections.traversals import (
    Section,
    build_section_sessions,
    section_speeds,
)
from roadwatch.plans.speeding.cooldown import compute_speed_fines_with_cooldown
from roadwatch.plans.stops.chains import build_accident_chains
from roadwatch.plans.traffic.convoys import find_convoy_groups
from roadwatch.plans.traffic.response import run_patrol_response_times
from roadwatch.sources.tables import SCHEMAS, read_reports, read_table
from tests.support import (
    archive,
    assert_rows,
    make_segment_crossing_reports,
    frame,
    make_stopped_reports,
)


def test_cooldown_propagates_across_time_blocks(spark):
    rng = random.Random(0)
    times = sorted(
        t for t in rng.choices(range(-900, 2500), k=1500) if not 400 < t < 800
    )
    expected = []
    for time_s in times:
        if expected and time_s - expected[-1][0] < 7:
            expected[-1][1] += 1
        else:
            expected.append([time_s, 0])
    reports = archive(spark, [{"time_s": time_s, "spd": 99} for time_s in times])
    result = compute_speed_fines_with_cooldown(reports, cooldown_s=7)
    assert_rows(result.select("time_s", "n_absorbed"), expected)


def test_cooldown_propagates_across_full_year_for_shared_id(spark):
    times = range(0, 365 * 86_400, 200)
    reports = archive(
        spark, [{"time_s": time_s, "vid": 0, "spd": 99} for time_s in times]
    )
    result = compute_speed_fines_with_cooldown(reports).select("time_s", "n_absorbed")
    assert_rows(result, [(time_s, 1) for time_s in times[::2]])


def test_response_times_match_dijkstra(spark, messy_data):
    speeds = defaultdict(list)
    for report in read_reports(spark, messy_data).filter("spd > 0").collect():
        speeds[report.xway, report.seg].append(report.spd)
    segments = read_table(spark, messy_data, "road_segments").collect()
    graph = {(segment.xway, segment.seg): [] for segment in segments}
    for xway, seg in graph:
        segment_speeds = speeds.get((xway, seg), [60])
        for src in {(xway, seg - 1), (xway, seg + 1)} & graph.keys():
            graph[src].append(
                (
                    (xway, seg),
                    math.ceil(3600 / (sum(segment_speeds) // len(segment_speeds))),
                )
            )
    for ramp in (
        read_table(spark, messy_data, "interchanges").filter("ramp_s >= 1").collect()
    ):
        src = (ramp.from_xway, ramp.from_seg)
        dst = (ramp.to_xway, ramp.to_seg)
        if src in graph and dst in graph:
            graph[src].append((dst, ramp.ramp_s))

    queue = sorted(
        (0, (s.xway, s.seg), (s.xway, s.seg)) for s in segments if s.has_station
    )
    shortest_paths = {}
    while queue:
        elapsed_s, station, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (elapsed_s, *station)
            for dst, edge_cost_s in graph[node]:
                heapq.heappush(queue, (elapsed_s + edge_cost_s, station, dst))

    assert 0 < len(shortest_paths) < len(graph)
    expected = [
        (*node, *shortest_paths.get(node, (None, None, None))) for node in graph
    ]
    assert_rows(run_patrol_response_times(spark, messy_data), expected)


def test_accident_chain_skips_earlier_stop_of_same_vehicle(spark):
    reports = archive(
        spark,
        [
            *make_stopped_reports((0, 30, 60, 500), vid=1, dir=1, pos=1000),
            *make_stopped_reports((10, 40, 70, 100), vid=2, dir=1, pos=2000),
            *make_stopped_reports((100, 130, 160, 190), vid=2, dir=1, pos=2500),
            *make_stopped_reports((190, 220, 250, 280), vid=3, dir=1, pos=5500),
            *make_stopped_reports((281, 310, 340, 370), vid=4, dir=1, pos=5600),
        ],
    )
    chains = build_accident_chains(reports).select("pos", "root_pos", "depth")
    assert_rows(
        chains,
        [
            (1000, 1000, 0),
            (2000, 1000, 1),
            (2500, 1000, 1),
            (5500, 1000, 2),
            (5600, 5600, 0),
        ],
    )


def test_finds_convoy_among_billion_candidate_pairs(spark):
    convoy_reports = [
        r
        for vid in (-1, -2)
        for r in make_segment_crossing_reports(
            range(0, 180, 30), range(10, 16), vid=vid
        )
    ]
    background_reports = [{"vid": vid, "pos": 10 * 1609} for vid in range(45_000)]
    assert_rows(
        find_convoy_groups(archive(spark, convoy_reports + background_reports)),
        [(-2, -2, 2, 1), (-1, -2, 2, 1)],
    )


def test_large_convoys_are_counted_without_enumerating_pairs(spark):
    # Three vehicle groups, five seconds apart: the middle group matches both of the others.
    start_times = {vid: 5 * (vid % 3) for vid in range(9000)}
    reports = [
        report
        for vid, start_s in start_times.items()
        for report in make_segment_crossing_reports(
            range(start_s, 180, 30), range(10, 16), vid=vid
        )
    ]
    expected = [
        (vid, 0, 9000, 8999 if start_s == 5 else 5999)
        for vid, start_s in start_times.items()
    ]
    assert_rows(find_convoy_groups(archive(spark, reports)), expected)


def test_section_length_can_exceed_bitmask_width(spark):
    segs = list(range(-10, 150))
    segs_with_gap = [70 if seg == 6 else seg for seg in segs]
    times = range(0, 30 * len(segs), 30)
    reports = archive(
        spark,
        [
            *make_segment_crossing_reports(times, segs, vid=1),
            *make_segment_crossing_reports(times, segs_with_gap, vid=2),
        ],
    )
    sections = frame(spark, [(1, 0, -10, 149, 60)], SCHEMAS["control_sections"])
    assert_rows(compute_multi_section_fines(reports, sections).select("vid"), [(1,)])
    sessions = build_section_sessions(reports, Section(0, 99))
    assert_rows(
        sessions.select("vid", "n_segments", "missing_segs"),
        [(1, 100, ""), (2, 99, "6")],
    )
    assert_rows(section_speeds(reports, Section(0, 99)).select("vid"), [(1,)])
