"""Test feed parsing, ingestion and the downstream report job."""

import os

import pytest
from roadwatch.plans.feed.loading import ingest_feed, load_valid_files, loaded_reports
from roadwatch.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows, frame, collect_sorted_rows

BASE_REPORT = (0, 1, 50, 0, 1, 0, 3, 5000)
VALID_LINES = {
    "0,1,50,0,1,0,3,5000": BASE_REPORT,
    "0;1;50;0;1;0;3;5000": BASE_REPORT,
    "0, 1;  50,\t0;\x0b1,\f0,3,5000": BASE_REPORT,
    "0,1,50,0,1,0,3,5000,; ": BASE_REPORT,
    "-0,+1,0000000000000000000000050,0,1,0,3,5000": BASE_REPORT,
    "-2147483648,1,50,0,1,0,3,9223372036854775807": (
        -(2**31),
        1,
        50,
        0,
        1,
        0,
        3,
        2**63 - 1,
    ),
}
# Synthetic feed lines that are deliberately malformed.
INVALID_LINES = {
    "": "Invalid record",
    "0,1,50,0,1,0,3": "Invalid record",
    "0,1,50,0,1,0,3, ": "Invalid record",
    "0,1,50,0,1,0,3,5000,9": "Invalid record",
    ",0,1,50,0,1,0,3,5000": "Invalid record",
    "," * 60_000 + "x": "Invalid record",
    " 0,1,50,0,1,0,3,5000": "Invalid field",
    "0 ,1,50,0,1,0,3,5000": "Invalid field",
    "0,1,50,0,1,0,3,5000 ": "Invalid field",
    "0,1,50,0,1,0,3,5000\x85": "Invalid field",
    "0,1,,0,1,0,3,5000": "Invalid field",
    "0,1,50.0,0,1,0,3,5000": "Invalid field",
    "0,1,+,0,1,0,3,5000": "Invalid field",
    "0,2147483648,50,0,1,0,3,5000": "Invalid field",
    "time,vid,spd,xway,lane,dir,seg,pos": "Invalid field",
}

FEED_LINES = [
    "0,1,91,0,1,0,10,16100",
    *(f"{25 * n};2;50;0;1;0;{52 + n};{84000 + 1500 * n}" for n in range(5)),
    *(f"{30 * n}, 3, 0, 1, 4, 1, 7, 12000" for n in range(4)),
]


@pytest.fixture
def feed_file(tmp_path):
    path = tmp_path / "feed.txt"
    path.write_text("\n".join(FEED_LINES) + "\n")
    return path


def test_ingest_is_idempotent_and_routes_each_line_to_one_table(
    spark, messy_data, tmp_path
):
    lines = read_table(spark, messy_data, "feed_lines")
    ingest_feed(lines, str(tmp_path))
    reports = ingest_feed(lines, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    ingested_ids = reports.select("line_id").union(quarantine.select("line_id"))
    assert_rows(ingested_ids, collect_sorted_rows(lines.select("line_id")))


def test_file_loads_are_atomic_idempotent_and_accept_corrected_files(spark, tmp_path):
    def load(last_line):
        rows = [
            (1, 10, 0, FEED_LINES[0]),
            (2, 20, 0, FEED_LINES[1]),
            (3, 20, 0, last_line),
        ]
        load_valid_files(frame(spark, rows, SCHEMAS["feed_lines"]), str(tmp_path))
        return loaded_reports(spark, str(tmp_path)).read().select("line_id")

    assert_rows(load("broken"), [(1,)])
    assert_rows(load(FEED_LINES[2]), [(1,), (2,), (3,)])
