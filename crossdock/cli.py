"""Command-line interface with one subcommand per job and flags derived from its parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import NoneType
from typing import Any, get_args, get_origin

from crossdock.errors import CrossdockError
from crossdock.jobs import JOBS
from crossdock.plans.context import Source
from crossdock.session import build_session
from crossdock.sources.inputs import Inputs

# Default number of rows to print when the result is not written anywhere.
_MAX_DISPLAY_ROWS = 20

_HELP = {
    "source": "the folder or JDBC URL to read",
    "output": "the folder to write to; a job that is given none runs as a trial",
}


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function, eval_str=True).parameters.values()
    return [parameter for parameter in parameters if parameter.name != "spark"]


def _iter_cli_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters, expanding each options dataclass into its fields."""
    for parameter in _get_parameters(job):
        is_option_group = dataclasses.is_dataclass(parameter.annotation)
        yield from (
            _get_parameters(parameter.annotation) if is_option_group else [parameter]
        )


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    value_type = next(
        (t for t in get_args(annotation) if t is not NoneType), annotation
    )
    kwargs: dict[str, Any] = {"type": value_type}
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(annotation) is Sequence:
        kwargs["nargs"] = "*"
    if parameter.default is parameter.empty:
        kwargs.update(required=True, help=_HELP.get(parameter.name))
    else:
        help_text = _HELP.get(parameter.name, "default: %(default)s")
        kwargs.update(default=parameter.default, help=help_text)
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def _build_description(job: Callable) -> str:
    option_groups = [
        p.annotation
        for p in _get_parameters(job)
        if dataclasses.is_dataclass(p.annotation)
    ]
    return "\n\n".join(map(inspect.getdoc, [job, *option_groups])).replace("``", "")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a setting is written KEY=VALUE")
    return key, value


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("crossdock", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = _build_description(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _iter_cli_parameters(job):
            _add_cli_argument(subparser, parameter)
        common = subparser.add_argument_group("options of all jobs")
        common.add_argument(
            "--show", type=int, metavar="ROWS", help="print rows of the result"
        )
        common.add_argument(
            "--save", metavar="FOLDER", help="store the result in a new folder"
        )
        common.add_argument(
            "--allow-empty",
            action="store_true",
            help="go on if a folder, file, map or schema that the job reads has no rows",
        )
        common.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        common.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
    return parser


def _resolve_argument(parameter: inspect.Parameter, cli_args: dict[str, Any]) -> Any:
    annotation = parameter.annotation
    if dataclasses.is_dataclass(annotation):
        return annotation(
            **{
                field.name: cli_args[field.name]
                for field in dataclasses.fields(annotation)
            }
        )
    return cli_args[parameter.name]


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job named in ``argv``. Return 0 on success, or 1 if it raises ``CrossdockError``."""
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    parameters = _get_parameters(job)
    spark = build_session(f"crossdock {args.job}", args.master, dict(args.conf))
    try:
        job_kwargs = {
            parameter.name: _resolve_argument(parameter, vars(args))
            for parameter in parameters
        }
        if parameters[0].annotation == Source:
            job_kwargs["source"] = Inputs(
                spark, args.source, require_rows=not args.allow_empty
            )
        result_df = job(spark, **job_kwargs)
    except CrossdockError as error:
        print(f"crossdock {args.job}: {error}", file=sys.stderr)
        return 1
    if args.save:
        result_df.write.parquet(args.save)
    if args.show or not (args.save or job_kwargs.get("output")):
        result_df.show(args.show or _MAX_DISPLAY_ROWS, truncate=False)
    return 0
