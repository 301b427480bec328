"""Command-line interface. Run `python -m tillstream`, or pass `tillstream/__main__.py` to `spark-submit`."""

import argparse
import inspect
import itertools
from collections.abc import Sequence

from tillstream.catalog import JOBS
from tillstream.layouts import layout_for
from tillstream.session import create_spark_session
from tillstream.sources.folders import watch_folder, watch_text
from tillstream.storage.files import FileSystem
from tillstream.streaming.capture import FeedCapture
from tillstream.streaming.console import ConsoleReports
from tillstream.streaming.report_suite import ReportSuite
from tillstream.streaming.statistics import watch_statistics


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Reports and analytics over order files."
    )
    commands = parser.add_subparsers(required=True)

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument("folder", help="where the CSV order files land")
    stream_parser.add_argument(
        "--layout",
        type=int,
        default=1,
        help="1 (the default), or any other integer for 2",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    trigger_group = stream_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default="5 seconds",
        help="how often to look for new files (%(default)s)",
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="catch up and stop",
    )

    reports = commands.add_parser(
        "reports",
        parents=[stream_parser],
        help="keep the seven live reports of a folder",
    )
    reports.add_argument(
        "--out",
        help="store the reports and their progress here, instead of printing them",
    )
    reports.add_argument(
        "--shared-scan",
        action="store_true",
        help="with --out: parse each file once for all reports",
    )
    reports.set_defaults(command=_cmd_reports)

    statistics = commands.add_parser(
        "statistics",
        parents=[stream_parser],
        help="keep the statistics report of a folder",
    )
    statistics.add_argument(
        "--out", required=True, help="where its versions and its progress are stored"
    )
    statistics.set_defaults(command=_cmd_statistics)

    capture = commands.add_parser(
        "capture",
        parents=[stream_parser],
        help="add a folder's files to the stored feeds",
    )
    capture.add_argument("data_dir", help="the folder of stored feeds")
    capture.set_defaults(command=_capture)

    run = commands.add_parser("run", help="run one job on the stored feeds")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from `tillstream list`"
    )
    run.add_argument("data_dir", help="the folder of stored feeds")
    run.add_argument(
        "--out",
        help="where the job's tables and its `result` go; a streaming job resumes there",
    )
    run.set_defaults(command=_cmd_run)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_cmd_list)
    return parser


def _get_trigger_options(arguments: argparse.Namespace) -> dict:
    return {"maxFilesPerTrigger": arguments.max_files} if arguments.max_files else {}


def _cmd_reports(arguments: argparse.Namespace) -> None:
    spark = create_spark_session()
    layout = layout_for(arguments.layout)
    if arguments.out:
        job = ReportSuite(spark, layout, arguments.out, arguments.shared_scan)
    else:
        job = ConsoleReports(spark, layout, keep=2)
    job.run(
        watch_folder(
            spark, arguments.folder, layout, **_get_trigger_options(arguments)
        ),
        arguments.every,
    )


def _cmd_statistics(arguments: argparse.Namespace) -> None:
    job_args = (arguments.folder, arguments.layout, arguments.out, arguments.every)
    watch_statistics(
        create_spark_session(), *job_args, **_get_trigger_options(arguments)
    ).result().drop("period").show()


def _capture(arguments: argparse.Namespace) -> None:
    spark = create_spark_session()
    job = FeedCapture(spark, layout_for(arguments.layout), arguments.data_dir)
    job.run(
        watch_text(spark, arguments.folder, **_get_trigger_options(arguments)),
        arguments.every,
    )


def _cmd_run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = (
        {"out": arguments.out} if "out" in inspect.signature(job).parameters else {}
    )
    result = job(create_spark_session(), arguments.data_dir, **options)
    if arguments.out:
        existing_names = FileSystem(result.sparkSession, arguments.out).names(
            arguments.out
        )
        candidates = itertools.chain(
            ["result"], (f"result-{run_no}" for run_no in itertools.count(2))
        )
        result.write.parquet(
            f"{arguments.out}/{next(name for name in candidates if name not in existing_names)}"
        )
    else:
        result.show()


def _cmd_list(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")
