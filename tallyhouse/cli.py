"""Command-line interface: ``python -m tallyhouse DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import logging
import os
import pkgutil
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tallyhouse.jobs.loads.runs import Mode, execute
from tallyhouse.plans.journal import FAILED
from tallyhouse.plans.load import LoadRun
from tallyhouse.session import build_session
from tallyhouse.sinks.database import ConnectionSettings, Database
from tallyhouse.spec import LoadSpec

logger = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TALLYHOUSE_DATABASE_PASSWORD"

EXIT_LOAD_FAILED = 1
EXIT_RUN_ERROR = 3


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Load exported workbooks into warehouse tables."
    )
    parser.add_argument(
        "data_dir", help="folder of the input tables or of a 'workbooks' folder"
    )
    parser.add_argument(
        "output_dir", help="folder for the warehouse tables and the logs"
    )
    parser.add_argument(
        "--mode",
        choices=[mode.value for mode in Mode],
        default=Mode.EVERYTHING.value,
        help="everything: stage, load and capture traffic (default); or only load or only capture",
    )
    parser.add_argument(
        "--reports",
        type=_resolve_specs,
        default="tallyhouse.catalog:REPORTS",
        metavar="MODULE:NAME",
        help="the list of load specs to run (default: the ten reports)",
    )
    parser.add_argument("--run-id", help="give the id of a stopped run to finish it")
    parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="stamp of updated rows (default: now, UTC)",
    )
    parser.add_argument(
        "--database-url", help="load into the tables of this JDBC database"
    )
    parser.add_argument(
        "--database-user", help=f"its password is read from ${PASSWORD_ENV_VAR}"
    )
    return parser


def _resolve_specs(name: str) -> Sequence[LoadSpec]:
    try:
        return tuple(pkgutil.resolve_name(name))
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline once and return the exit code, nonzero if any table failed to load."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()

    mode = Mode(args.mode)
    run_options = {"load_time": args.load_time, "run_id": args.run_id}
    run = LoadRun(**{name: value for name, value in run_options.items() if value})
    logger.info("starting run %s with load time %s", run.run_id, run.load_time)
    try:
        database = None if mode is Mode.CAPTURE_ONLY else _resolve_database(spark, args)
        report_df = execute(
            spark, args.data_dir, mode, args.output_dir, run, database, args.reports
        )
    except (ConnectionError, FileNotFoundError) as error:
        logger.error("%s", error)
        return EXIT_RUN_ERROR
    if report_df is None:
        return 0
    report_df.show(truncate=False)
    return (
        0
        if report_df.filter(report_df.status == FAILED).isEmpty()
        else EXIT_LOAD_FAILED
    )


def _resolve_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    """Return the database from the CLI arguments, falling back to the session config, or None."""
    settings = ConnectionSettings.from_session(spark)
    if args.database_url:
        password = os.environ.get(PASSWORD_ENV_VAR)
        settings = ConnectionSettings(args.database_url, args.database_user, password)
    return Database(spark, settings) if settings else None
