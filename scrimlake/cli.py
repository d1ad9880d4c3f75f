"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from scrimlake.jobs import discover_jobs
from scrimlake.models.reports import CSV_OPTIONS, REPORT_SORT_KEYS
from scrimlake.session import build_session
from scrimlake.sources.storage import remove_staging_tables


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and show or save its result. `jobs` defaults to the warehouse jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, order_by, num_rows, output_path, file_format = (
        options.pop(name)
        for name in ("job", "master", "order_by", "show", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scrimlake").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result = job(spark, options.pop("data_dir"), **options)
        if order_by:
            result = result.orderBy(*order_by)
        if output_path:
            writer = (
                result.write.options(**CSV_OPTIONS)
                if file_format == "csv"
                else result.write
            )
            writer.save(output_path, format=file_format, mode="errorifexists")
        elif num_rows:
            result.show(num_rows, truncate=False)
    finally:
        remove_staging_tables(spark)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scrimlake", description="Match telemetry on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_common_options(subparser)
        subparser.set_defaults(job=job, order_by=REPORT_SORT_KEYS.get(name))
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argparse_kwargs(parameter),
            )
    return parser


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        dest="data_dir",
        action="append",
        required=True,
        help="folder with input tables; repeat it to search several in order",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--order-by", nargs="+", metavar="COLUMN", help="columns to sort rows by"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print, or 0"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write all rows to this new folder instead"
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _get_argparse_kwargs(parameter: inspect.Parameter) -> dict:
    """Return argparse kwargs for a parameter typed `bool`, `T`, `T | None` or `Sequence[T]`."""
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": (*typing.get_args(annotation), annotation)[0],
        "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        "default": parameter.default,
        "help": "default: %(default)s" if parameter.default else None,
    }
