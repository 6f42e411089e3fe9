"""CLI entry point: ``python -m skyledger JOB --extracts FOLDER --store FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from skyledger.jobs import Job, discover_jobs
from skyledger.model.grants import Grant
from skyledger.operators.violations import IntegrityError
from skyledger.session import build_session
from skyledger.sources.database import Database, UnknownTableError


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print its result or write it as Parquet."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "output", "show")
    )
    spark = build_session()
    db = Database(spark, options.pop("extracts"), options.pop("store"))
    try:
        result_df = job(spark, db, **options)
    except IntegrityError as error:
        parser.exit(1, f"{job.__name__} changed nothing: {error}\n")
    except UnknownTableError as error:
        parser.error(f"{error}; check --extracts and --store")
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--extracts", help="folder with <name>.parquet for each table and feed"
    )
    common.add_argument(
        "--store", help="folder of the written tables; they override the extracts"
    )
    common.add_argument(
        "--output", help="new folder that takes the whole result as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="Flight booking jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each keyword-only job parameter that can be parsed from a string."""
    hints = get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        types = (
            {hints[name], *get_args(hints[name])} if default is None else {hints[name]}
        )
        if DataFrame in types or Grant in get_args(hints[name]):
            continue
        if get_origin(hints[name]) is Literal:
            kwargs = {"choices": get_args(hints[name])}
        elif bool in types:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            converters = {datetime: _instant, int: int, float: float, str: str}
            kwargs = {
                "type": next(
                    (fn for t, fn in converters.items() if t in types), json.loads
                )
            }
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
