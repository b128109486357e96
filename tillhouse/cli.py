"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

import tillhouse
from tillhouse.session import build_session
from tillhouse.sources.catalog import read_catalog_tables
from tillhouse.streaming.runner import TriggerConfig

_CATALOG_PREFIX = "catalog:"


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = getattr(tillhouse, options.pop("job"))
    output_path = options.pop("save")
    file_format = options.pop("format")
    num_rows = options.pop("show")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )

    spark = build_session()
    if (options["source"] or "").startswith(_CATALOG_PREFIX):
        options["source"] = read_catalog_tables(
            spark, options["source"].removeprefix(_CATALOG_PREFIX)
        )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.save(output_path, format=file_format, header=True)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description=tillhouse.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in tillhouse.__all__:
        job = getattr(tillhouse, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "csv", "json"],
            default="parquet",
            help="for --save",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, source, *parameters = inspect.signature(job).parameters.values()
    parser.add_argument(
        "source",
        nargs=None if source.default is source.empty else "?",
        help=f"a folder of <table>.parquet, or {_CATALOG_PREFIX}NAMESPACE",
    )
    # Skip keyword-only parameters: they take DataFrames, which can only be passed from Python.
    for parameter in (
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ):
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--every", metavar="INTERVAL", help='keep running, e.g. "1 minute"'
            )
            parser.add_argument(
                "--files-per-batch", type=int, default=parameter.default.files_per_batch
            )
        elif parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_get_type_converter(parameter.annotation) or str,
                nargs=(
                    "+" if typing.get_origin(parameter.annotation) is Sequence else None
                ),
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )


def _get_type_converter(annotation: object) -> Callable[[str], object] | None:
    """Return the argparse converter for an int or date annotation, including optional and sequence types."""
    converter = {int: int, date: date.fromisoformat}.get(annotation)
    return converter or next(
        filter(None, map(_get_type_converter, typing.get_args(annotation))), None
    )
