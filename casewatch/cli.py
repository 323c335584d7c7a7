"""Command-line interface: `python -m casewatch <job> --source <folder>`. Job parameters are exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from casewatch.catalog import discover_jobs
from casewatch.plans.maintenance import run_sql
from casewatch.session import build_session
from casewatch.sources.database import Database
from casewatch.sources.tables import Tables

# Option value converters, keyed by parameter annotation. Options with other annotations remain strings.
_CONVERTERS = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "Database | None": Database,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, source, output_path, num_rows, conf = (
        options.pop(name) for name in ("job", "source", "save", "show", "conf")
    )
    options |= dict(options.pop("bind", []))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("casewatch").setLevel(logging.INFO)

    spark = build_session(settings=dict(conf))
    result_df = job(spark, Tables(spark, *source), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source",
        nargs="+",
        required=True,
        help="stores or folders of <table>.parquet, in order",
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="without --save, print this many rows",
    )
    common.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="casewatch", description="Drug safety reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (discover_jobs() | {"sql": run_sql}).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.default is not parameter.empty:
                option = f"--{parameter.name.replace('_', '-')}"
                converter = _CONVERTERS.get(parameter.annotation, str)
                kwargs = (
                    {"action": "store_true"}
                    if parameter.annotation == "bool"
                    else {"type": converter}
                )
                job_parser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )

    sql_parser = subparsers.choices["sql"]
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--bind",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="set :NAME",
    )
    return parser
