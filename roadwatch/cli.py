"""Command-line interface."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException

from roadwatch.catalog import discover_jobs
from roadwatch.plans.feed.traffic_reports import write_traffic_reports
from roadwatch.session import get_session
from roadwatch.sources.tables import write_table
from roadwatch.sources.workspace import resolve_output_folder
from roadwatch.streaming.job import DEFAULT_DELAY_S
from roadwatch.streaming.traffic_reports import LivePromptAlerts, LiveTrafficReports


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, OSError, StreamingQueryException) as error:
        print(f"roadwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "roadwatch", description="Highway telemetry analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    reports = subparsers.add_parser(
        "reports", help="write the three reports from a raw feed"
    )
    reports.add_argument("input", help="a feed file, or a folder of them")
    reports.add_argument("output", help="the folder for the reports")
    reports.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    reports.add_argument(
        "--single-file", action="store_true", help="one file per report"
    )
    reports.set_defaults(command=_run_reports_command)

    watch = subparsers.add_parser(
        "watch", help="keep the three reports growing from a live feed"
    )
    watch.add_argument("input", help="the folder in which feed files arrive")
    watch.add_argument("output", help="the folder for the reports and the job's state")
    watch.add_argument("--strict", action="store_true", help="fail on an invalid line")
    watch.add_argument(
        "--delay",
        type=int,
        default=DEFAULT_DELAY_S,
        help="seconds to wait for late reports",
    )
    watch.add_argument(
        "--clock-origin",
        type=int,
        help="the Unix time at which the feed's clock read 0",
    )
    watch.add_argument(
        "--prompt-alerts",
        action="store_true",
        help="write only accident alerts, at once and in order of arrival",
    )
    watch.add_argument(
        "--then",
        choices=["wait", "pause", "finish"],
        default="wait",
        help="after the files that are there: wait for more, stop for now, or end the feed",
    )
    watch.set_defaults(command=_run_watch_command)

    run = subparsers.add_parser("run", help="run a job on the tables of a data folder")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from 'list'"
    )
    run.add_argument("data", help="the folder with the Parquet tables")
    run.add_argument("output", help="the folder for the job's output")
    run.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def _run_reports_command(arguments: argparse.Namespace) -> None:
    write_traffic_reports(
        get_session(),
        arguments.input,
        arguments.output,
        strict=arguments.strict,
        single_file=arguments.single_file,
    )


def _run_watch_command(arguments: argparse.Namespace) -> None:
    spark = get_session()
    output_dir = arguments.output
    strict = arguments.strict
    if arguments.prompt_alerts:
        job = LivePromptAlerts(spark, output_dir, strict=strict)
    else:
        job = LiveTrafficReports(
            spark,
            output_dir,
            arguments.delay,
            strict=strict,
            clock_origin_s=arguments.clock_origin,
        )
    if arguments.then == "finish":
        job.run_to_end(arguments.input)
    else:
        trigger = {"availableNow": True} if arguments.then == "pause" else {}
        job.watch(arguments.input, **trigger).awaitTermination()


def _run(arguments: argparse.Namespace) -> None:
    spark = get_session()
    job = discover_jobs()[arguments.job]
    output_dir = resolve_output_folder(spark, arguments.output)
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, arguments.data, output_dir)
    else:
        write_table(job(spark, arguments.data), output_dir, arguments.job)


def _run_list_command(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
