"""Run a job on a Parquet export or a database. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from stockyard.jobs import JOBS
from stockyard.loading.tables import drop_tables
from stockyard.session import build_session
from stockyard.sources.database import Database
from stockyard.sources.editions import Editions, WorkingCopy
from stockyard.sources.tables import Source, open_tables
from stockyard.streaming.runtime import Pace

_DATABASE_PREFIX = "database:"

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_OPTIONS = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Number": {"type": Decimal},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "tuple[Number, Number]": {"type": Decimal, "nargs": 2},
    "Mapping[str, Mapping[str, Any]]": {"type": json.loads, "metavar": "JSON"},
    "Pace": {"type": Pace, "metavar": "INTERVAL"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockyard", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*JOBS.values(), drop_tables):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="publish the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "source" and parameter.annotation == "Source":
            parser.add_argument(
                "source", help=f"export folder, or {_DATABASE_PREFIX}NAME"
            )
            parser.add_argument(
                "--changes",
                metavar="FOLDER",
                help="output of a load or merge to apply to it",
            )
        elif name == "source":
            parser.add_argument("source", help="folder of the Parquet export")
        elif parameter.kind is parameter.KEYWORD_ONLY:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default}",
                **_OPTIONS[parameter.annotation.removesuffix(" | None")],
            )


def _open_source(spark: SparkSession, location: str, changes_dir: str | None) -> Source:
    source: Source = location
    if location.startswith(_DATABASE_PREFIX):
        database = Database.open(spark, location.removeprefix(_DATABASE_PREFIX))
        source = database.tables().with_implied_rows()
    if changes_dir is None:
        return source
    version_store = Editions(spark, changes_dir)
    if version_store.latest() is None:
        raise FileNotFoundError(f"Nothing has been published in {changes_dir}.")
    return WorkingCopy(version_store, open_tables(spark, source)).tables()


def main(argv: Sequence[str] | None = None) -> None:
    parameters = vars(build_parser().parse_args(argv))
    job = parameters.pop("job")
    output_dir = parameters.pop("save")
    num_rows = parameters.pop("show")
    spark = build_session(f"stockyard {job.__name__}")
    if "source" in parameters:
        changes_dir = parameters.pop("changes", None)
        parameters["source"] = _open_source(spark, parameters["source"], changes_dir)
    result = job(spark, **parameters)
    if output_dir:
        with Editions(spark, output_dir).publishing() as version_dir:
            result.write.parquet(f"{version_dir}/{job.__name__}")
        print(f"{version_dir}/{job.__name__}")
    else:
        result.show(num_rows, truncate=False)
