"""Command-line interface with one subcommand per library job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reelwise.cli.commands import COMMANDS, Group
from reelwise.cli.flags import add_flags, invoke_job
from reelwise.session import build_session
from reelwise.streaming.runner import StreamJob

_PROGRAM = Group(
    about="Ratings analytics and movie recommendations on Spark.", commands=COMMANDS
)


def _add_commands(parser: argparse.ArgumentParser, commands: Mapping) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in commands.items():
        description = (
            job.about
            if isinstance(job, Group)
            else inspect.getdoc(job).replace("``", "")
        )
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, allow_abbrev=False
        )
        if isinstance(job, Group):
            _add_commands(subparser, job.commands)
            continue
        subparser.set_defaults(job=job)
        add_flags(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="a new folder to write the result to, instead of printing it",
            )
            subparser.add_argument(
                "--output-format", default="parquet", help="default: %(default)s"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                help="the rows to print (default: %(default)s)",
            )


def build_parser(
    program: Group = _PROGRAM, name: str = "reelwise"
) -> argparse.ArgumentParser:
    """Build the argument parser for all commands in ``program``."""
    parser = argparse.ArgumentParser(
        name,
        description=program.about,
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    _add_commands(parser, program.commands)
    return parser


def _handle_result(result: object, args: argparse.Namespace) -> None:
    if isinstance(result, StreamJob):
        result.wait()
    elif isinstance(result, DataFrame) and args.output:
        result.write.save(args.output, args.output_format, header=True)
    elif isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    elif result is not None:
        print(result)


def main(
    argv: Sequence[str] | None = None, program: Group = _PROGRAM, name: str = "reelwise"
) -> int:
    """Run the selected command and return its exit status."""
    args = build_parser(program, name).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    try:
        _handle_result(
            invoke_job(args.job, build_session(f"{name} {args.job.__name__}"), args),
            args,
        )
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    return 0
