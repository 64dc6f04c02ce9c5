"""End-to-end CLI tests, from argument parsing to output files."""

import pytest

from roadwatch.catalog import discover_jobs
from roadwatch.cli import main

pytestmark = pytest.mark.usefixtures("spark")

STOPPED_VEHICLE_LINES = [f"{30 * n},3,0,1,4,1,7,12000\n" for n in range(5)]


def read_part_file_lines(folder):
    return sorted(
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    )


def test_reports_writes_single_file_output(tmp_path):
    (tmp_path / "feed.txt").write_text("".join(STOPPED_VEHICLE_LINES[:4]))
    assert (
        main(["reports", str(tmp_path / "feed.txt"), str(tmp_path), "--single-file"])
        == 0
    )
    assert (tmp_path / "accidents.csv").read_text() == "0,90,3,1,7,1,12000\n"


def test_watch_pauses_resumes_and_finishes(tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "first.txt").write_text(
        "".join([*STOPPED_VEHICLE_LINES[:3], "0,1,91,0,1,0,10,16100\n"])
    )
    assert main(["watch", str(input_dir), str(output_dir), "--then", "pause"]) == 0
    assert read_part_file_lines(output_dir / "speedfines.csv") == ["0,1,0,10,0,91"]

    (input_dir / "second.txt").write_text("".join(STOPPED_VEHICLE_LINES[3:]))
    assert main(["watch", str(input_dir), str(output_dir), "--then", "finish"]) == 0
    assert read_part_file_lines(output_dir / "speedfines.csv") == ["0,1,0,10,0,91"]
    assert read_part_file_lines(output_dir / "accidents.csv") == [
        "0,90,3,1,7,1,12000",
        "30,120,3,1,7,1,12000",
    ]


def test_watch_emits_prompt_alert_on_fourth_report(tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    command = [
        "watch",
        str(input_dir),
        str(output_dir),
        "--prompt-alerts",
        "--then",
        "pause",
    ]
    (input_dir / "first.txt").write_text(
        "".join([*STOPPED_VEHICLE_LINES[2:], "not a report\n"])
    )
    assert main(command) == 0
    assert read_part_file_lines(output_dir / "accidents.csv") == []

    (input_dir / "second.txt").write_text(STOPPED_VEHICLE_LINES[0])
    assert main(command) == 0
    assert read_part_file_lines(output_dir / "accidents.csv") == ["60,0,3,1,7,1,12000"]


@pytest.mark.parametrize("command", [["reports"], ["watch", "--then", "pause"]])
def test_errors_print_message_and_return_nonzero_exit_code(tmp_path, capsys, command):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    assert main([*command, str(input_dir), output_dir]) == 1
    assert "does not exist" in capsys.readouterr().err

    input_dir.mkdir()
    assert main([*command, str(input_dir), " "]) == 1
    assert "is blank" in capsys.readouterr().err

    (input_dir / "feed.txt").write_text("1,2,3\n")
    assert main([*command, str(input_dir), output_dir, "--strict"]) == 1
    assert "Invalid record: 1,2,3" in capsys.readouterr().err


def test_run_writes_job_output(spark, small_data, tmp_path):
    assert main(["run", "top_speeders", small_data, str(tmp_path)]) == 0
    assert main(["run", "speed_fines", small_data, str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "top_speeders")).count() > 0
    assert read_part_file_lines(tmp_path / "speedfines.csv")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
