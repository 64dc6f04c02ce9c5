"""Generate a small synthetic test dataset with many edge cases.

A few vehicles share a few locations, so ties, overlaps and exact boundary values are common. The
data includes nulls, duplicates, negative timestamps, and minimum and maximum integer values.
"""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from roadwatch.schema import FIELDS
from roadwatch.sources.tables import SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Synthetic feed lines that are deliberately malformed.
BAD_LINES = [
    None,
    "",
    ",,,",
    "time_s,vid,spd,xway,lane,dir,seg,pos",
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7, ",
    "1,2,3,4,5,6,7,8,9",
    " 1,2,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,8 ",
    "1,2,3,4,5,6,7,8\N{LINE SEPARATOR}",
    "1,2,,4,5,6,7,8",
    "1,2,3.0,4,5,6,7,8",
    '1,"2",3,4,5,6,7,8',
    "1,2147483648,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,9223372036854775808",
    "1,\N{NO-BREAK SPACE}2,3,4,5,6,7,8",
    "1,\N{FULLWIDTH DIGIT TWO},3,4,5,6,7,8",
    "1,2,3,4,5,6,7,8" * 4000,
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write Parquet tables to ``folder``. Missing values are null and missing tables are empty."""
    conn = duckdb.connect()
    for name, schema in SCHEMAS.items():
        conn.execute(f"CREATE TABLE {name} ({schema.replace('ARRAY<INT>', 'INT[]')})")
        if tables.get(name):
            columns = conn.table(name).columns
            values = {
                column: [row.get(column) for row in tables[name]] for column in columns
            }
            conn.from_arrow(pa.table(values)).insert_into(name)
        conn.table(name).write_parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def write_messy_tables(folder: Path, seed: int, max_delay_s: int | None = None) -> str:
    """Write all tables. Setting ``max_delay_s`` caps report delays and omits extreme timestamps."""
    rng = random.Random(seed)
    reports = _generate_archive(rng, max_delay_s)
    return write_tables(
        folder,
        position_reports=reports,
        feed_lines=_generate_feed_lines(rng, reports),
        report_corrections=_generate_corrections(rng, reports),
        vehicle_records=_generate_vehicle_records(rng),
        road_segments=_generate_road_segments(rng),
        interchanges=_generate_interchanges(rng),
        control_sections=_generate_control_sections(rng),
        work_zones=_generate_work_zones(rng),
        patrol_calls=_generate_patrol_calls(rng, reports),
    )


def _generate_trip_reports(rng, vid, start_s):
    xway = rng.choice([0, 0, 1])
    direction = rng.choice([0, 0, 0, 1, 1, 1, 2])
    sign = -1 if direction == 1 else 1
    time_s = start_s
    pos = 87_700 - sign * rng.randrange(3000, 7000, 50)
    cruise_mph = rng.choice([20, 30, 55, 61, 70, 90, 91, 110])
    stop_steps_left = 0
    for _ in range(rng.randint(12, 34)):
        stop_steps_left = max(stop_steps_left - 1, 0) or (
            rng.random() < 0.07
        ) * rng.randint(2, 9)
        spd = 0 if stop_steps_left else cruise_mph + rng.choice([-1, 0, 0, 1, 8])
        step_s = rng.choices(
            [30, 0, 20, 40, 41, 91, 180, 181], [40, 2, 1, 1, 1, 1, 1, 1]
        )[0]
        time_s += step_s
        pos += sign * 50 * round(spd * 13.4 / 50)
        seg = pos // 1609 if rng.random() < 0.98 else rng.choice([-1, 53])
        spd = spd if rng.random() < 0.98 else rng.choice([-1, 5, 255])
        lane = rng.choice([0, 1, 2, 3, 4, 9])
        drift_m = time_s % 7 if vid % 5 == 3 else 0
        yield dict(
            zip(FIELDS, (time_s, vid, spd, xway, lane, direction, seg, pos + drift_m))
        )


def _generate_boundary_reports():
    for vid, time_s, pos in [(901, INT_MAX, LONG_MAX), (902, INT_MIN, LONG_MIN)]:
        for direction in (0, 1):
            base = {
                "time_s": time_s,
                "vid": vid,
                "xway": 0,
                "lane": 1,
                "dir": direction,
            }
            for offset in (0, 10):
                yield from [
                    {**base, "vid": vid + offset, "spd": 0, "seg": time_s, "pos": pos}
                ] * 4
            for seg in range(52, 58):
                yield {**base, "spd": time_s, "seg": seg, "pos": pos}
                yield {
                    **base,
                    "vid": 903,
                    "spd": 95,
                    "seg": seg,
                    "pos": (pos, -1 - pos)[seg % 2],
                }


def _generate_archive(rng, max_delay_s):
    reports = [] if max_delay_s else list(_generate_boundary_reports())
    for _ in range(64):
        vid = rng.choice([0, -5, *range(1, 30), *[0] * 8])
        trip = list(_generate_trip_reports(rng, vid, rng.randrange(-900, 1500, 30)))
        if rng.random() < 0.1:
            trip = [{**report, "dir": 1 - report["dir"]} for report in trip]
        reports += trip
        if rng.random() < 0.08:
            leader_vid = rng.randrange(100, 800)
            for offset in range(3):
                overrides = {"vid": leader_vid + offset}
                reports += [
                    {**r, **overrides, "time_s": r["time_s"] + 5 * offset} for r in trip
                ]
    reports += rng.sample(reports, len(reports) // 30)

    arrivals = []
    for report in reports:
        delay_s = rng.choices([0, 2, 180, 700, 1500], [20, 8, 1, 1, 1])[0]
        received_s = min(max(report["time_s"], -900), 5000) + min(
            delay_s, max_delay_s or delay_s
        )
        null_fields = {rng.choice(FIELDS): None} if rng.random() < 0.02 else {}
        arrivals.append({**report, **null_fields, "received_s": received_s})
    arrivals.sort(key=lambda report: report["received_s"])
    archive_rows = [
        {**report, "report_id": report_id, "delivery_no": report["received_s"] // 1200}
        for report_id, report in enumerate(arrivals)
    ]
    archive_rows += rng.sample(archive_rows, len(archive_rows) // 30)
    archive_rows += [
        rng.choice([r for r in archive_rows if r["spd"] == spd]) for spd in (0, 91)
    ] * 15
    rng.shuffle(archive_rows)
    return archive_rows


def _generate_feed_lines(rng, reports):
    def format_line(report):
        fields = [
            rng.choice(["{}", "{}", "{:+}", "{:03}"]).format(report[f]) for f in FIELDS
        ]
        return rng.choice([",", ",", ";", ", ", ";\t"]).join(fields) + rng.choice(
            ["", ",; "]
        )

    lines = [
        (r["delivery_no"], format_line(r)) for r in reports if None not in r.values()
    ]
    lines += [(rng.choice([0, 1]), line) for line in BAD_LINES]
    rng.shuffle(lines)
    return [
        {
            "line_id": line_id,
            "file_id": 10 * delivery_no + line_id % 5,
            "delivery_no": delivery_no,
            "line": line,
        }
        for line_id, (delivery_no, line) in enumerate(lines)
    ]


def _generate_corrections(rng, reports):
    corrections = []
    for correction_id, report in enumerate(rng.choices(reports[:200], k=260)):
        overrides = rng.choice(
            [
                {},
                {"spd": rng.choice([0, 50, 95, None])},
                {"vid": rng.randrange(30)},
                {"report_id": 100_000 + rng.randrange(30)},
            ]
        )
        correction = {
            **report,
            **overrides,
            "correction_id": correction_id,
            "is_delete": rng.random() < 0.3,
        }
        corrections.append(
            correction | (dict.fromkeys(FIELDS) if correction["is_delete"] else {})
        )
    return rng.sample(corrections, len(corrections)) + corrections[:10]


def _generate_vehicle_records(rng):
    return [
        {
            "record_id": record_id,
            "vid": rng.choice([1, 1, 1, 901, 999, *range(2, 24)]),
            "valid_from_s": rng.choice([INT_MIN, -5000, INT_MAX, *range(0, 1500, 150)]),
            "plate": rng.choice(["AB 12", "ab-12", "AB12", "äb1", " - ", None]),
            "vehicle_class": rng.choice(["car", "car", "Car", "truck", None]),
            "fleet_id": rng.choice([1, 1, 2, None]),
        }
        for record_id in rng.sample(range(90), 90)
    ]


def _generate_road_segments(rng):
    return [
        {
            "xway": xway,
            "seg": seg,
            "start_pos": seg * 1609,
            "end_pos": (seg + 1) * 1609,
            "lanes": rng.choice([2, 3, None]),
            "limit_mph": rng.choice([55, 70, 100, None]),
            "has_station": rng.random() < 0.05,
        }
        for xway in range(4)
        for seg in range(-3, 70)
        if rng.random() < 0.92
    ]


def _generate_interchanges(rng):
    return [
        {
            "ramp_id": ramp_id,
            **{f"{end}_xway": rng.randrange(5) for end in ("from", "to")},
            **{f"{end}_seg": rng.randrange(-3, 72) for end in ("from", "to")},
            "ramp_s": rng.choice([1, 30, 60, 60, 0, -5, None]),
        }
        for ramp_id in range(90)
    ]


def _generate_control_sections(rng):
    bounds = [
        (52, 56),
        (52, 56),
        (53, 53),
        (56, 52),
        (54, 57),
        (-1, 200),
        (INT_MIN, INT_MAX),
    ]
    return [
        {
            "section_id": 100 * xway + index,
            "xway": xway,
            "first_seg": first_seg,
            "last_seg": last_seg,
            "limit_mph": rng.choice([40, 60, 60, None]),
        }
        for xway in range(3)
        for index, (first_seg, last_seg) in enumerate(bounds)
    ]


def _generate_work_zones(rng):
    seg_lists = [
        None,
        [],
        [None],
        [52, 53, 54, 55],
        [56, 55, 55, None, 54, 53],
        [51, 52, 53, 55, 56],
    ]
    return [
        {
            "zone_id": zone_id,
            "xway": rng.randrange(2),
            "dir": rng.choice([0, 1, None]),
            "segs": seg_lists[zone_id % len(seg_lists)],
            "from_s": rng.choice([INT_MIN, -300, 0, 600]),
            "to_s": rng.choice([None, None, 0, 900, 1500]),
            "limit_mph": rng.choice([25, 55, 55, 70]),
        }
        for zone_id in range(24)
    ]


def _generate_patrol_calls(rng, reports):
    stopped_reports = [
        r
        for r in reports
        if r["spd"] == 0 and None not in r.values() and r["vid"] < 900
    ]
    return [
        {
            "call_id": call_id,
            "time_s": report["time_s"] + rng.choice([-1, 0, 90, 600, 601]),
            "vid": rng.choice([report["vid"], report["vid"], 7, None]),
            "xway": report["xway"],
            "dir": rng.choice([report["dir"], report["dir"], None]),
            "seg": rng.choice(
                [report["seg"], report["seg"] + 1, report["seg"] - 2, None]
            ),
            "finding": rng.choice(["collision", "breakdown", "harmless", None]),
            "note": "",
        }
        for call_id, report in enumerate(rng.choices(stopped_reports, k=60))
    ]
