"""Command-line interface: ``python -m switchboard <job> <data_dir> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from switchboard.errors import ConfigError, ParameterError
from switchboard.jobs import JOBS
from switchboard.session import build_session


def _empty_to_none(text: str) -> str | None:
    return text or None


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_empty_to_none,
        nargs="+" if parameter.annotation == "Sequence[str]" else None,
        required=required,
        default=None if required else parameter.default,
        help="required" if required else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter. Empty values parse as None."""
    parser = argparse.ArgumentParser(
        prog="switchboard", description="Contact-centre data preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the tables or the landed files"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of showing its start",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("switchboard").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except (ConfigError, ParameterError) as error:
        parser.exit(2, f"switchboard: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=48)
