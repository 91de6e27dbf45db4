"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from haulwatt.catalog import discover_jobs
from haulwatt.session import build_session
from haulwatt.sources.paths import Location
from haulwatt.streaming.playback import RunRegistry

_STOP_COMMANDS = ("stop_backfill", "stop_playback")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argparse_options(annotation: object) -> dict | None:
    """Return the ``add_argument`` options for a type annotation, or None if it cannot be parsed from a string."""
    arg_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if arg_type is bool:
        return {"action": "store_true"}
    if get_origin(arg_type) is Sequence:
        return {"type": get_args(arg_type)[0], "nargs": "+"}
    converters = {
        str: str,
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    return {"type": converters[arg_type]} if arg_type in converters else None


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    annotations = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if options := _get_argparse_options(annotations[name]):
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print when not saving",
    )


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the ``offered`` jobs, which default to the fleet jobs."""
    parser = argparse.ArgumentParser(
        "haulwatt", description="Run one of the library's jobs."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            commands.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    for name in () if offered else _STOP_COMMANDS:
        run_type = name.removeprefix("stop_")
        stop_parser = commands.add_parser(
            name, help=f"Ask a running {run_type} to stop after its current batch."
        )
        stop_parser.add_argument(
            "out_dir", help=f"the output folder of that {run_type}"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulwatt").setLevel(logging.INFO)
    command = arguments.pop("command")
    spark = build_session(f"haulwatt {command}")
    if command in _STOP_COMMANDS:
        RunRegistry(Location(spark, arguments["out_dir"])).request_stop()
        return
    save_path = arguments.pop("save")
    num_rows = arguments.pop("show")
    result = (offered or discover_jobs())[command](spark, **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
