"""Command-line interface: ``lodgelens JOB FOLDER [options]``, with one option per job parameter."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import types
import typing
from collections.abc import Sequence

from lodgelens.catalog import JOB_MODULES, Job, jobs
from lodgelens.session import build_session
from lodgelens.sources.tables import table_path, write_table
from lodgelens.sources.tsv import export, is_tsv_compatible

_OPTION_HELP = {
    "batches": "in how many batches to apply the updates",
    "before": "learn only from bookings before this date",
    "cities": "only these cities",
    "exclude_self": "don't offer a listing as its own alternative",
    "ids": "only these listings",
    "k": "how many to return",
    "max_pct": "how much more the dearer of two substitutes may cost, in percent",
    "mode": "use all descriptions of a neighbourhood, or only that of its first listing",
    "n": "how many alternatives to return",
    "neighbourhoods": "only these neighbourhoods",
    "poll_seconds": "keep running, and look for new files this often",
    "price_pct": "how much more than the listing an alternative may cost, in percent",
    "rings": "test only a boundary's first outline, or also its holes and further polygons",
}


def build_parser(
    program: str = "lodgelens", modules: Sequence[str] = JOB_MODULES
) -> argparse.ArgumentParser:
    """Build a parser for the package ``program``, with one subcommand per job in ``modules``."""
    summary = inspect.getdoc(importlib.import_module(program)).splitlines()[0]
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    program: str = "lodgelens",
    modules: Sequence[str] = JOB_MODULES,
) -> None:
    """Run one job, write its result if an output directory is given, and print its first rows."""
    options = vars(build_parser(program, modules).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("folder")
    show_rows = options.pop("show")
    job = jobs(modules)[name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    export_dir = None if job_writes_output else options.pop("output_dir")
    result = job(build_session(options.pop("local_cores")), input_dir, **options)
    if export_dir is not None and is_tsv_compatible(result):
        result = export(result, export_dir, name)
    elif export_dir is not None:
        result = write_table(result, table_path(export_dir, name))
    if show_rows:
        result.show(show_rows, truncate=40)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, dir_parameter, *parameters = inspect.signature(job).parameters.values()
    parser.add_argument("folder", metavar=dir_parameter.name.upper())
    parser.add_argument("--output-dir", help="the folder for the results")
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    parser.add_argument(
        "--local-cores", type=int, help="run here instead of on a cluster"
    )
    hints = typing.get_type_hints(job)
    for parameter in parameters:
        if parameter.name == "output_dir":
            continue
        default_help = "" if parameter.default is None else " (default: %(default)s)"
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            default=parameter.default,
            help=_OPTION_HELP.get(parameter.name, "") + default_help,
            **_argument_options(hints[parameter.name]),
        )


def _argument_options(hint: object) -> dict[str, object]:
    """Map a type hint to keyword arguments for ``add_argument``."""
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin in (types.UnionType, typing.Union):
        return _argument_options(type_args[0])
    if origin is list:
        return {"nargs": "+", **_argument_options(type_args[0])}
    if origin is typing.Literal:
        return {"choices": type_args}
    if hint is bool:
        return {"action": "store_true"}
    return {"type": datetime.date.fromisoformat if hint is datetime.date else hint}
