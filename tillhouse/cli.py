"""The command line: ``tillhouse COMMAND``, or ``spark-submit tillhouse/__main__.py COMMAND`` on a cluster."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.deliveries import read_delivery
from tillhouse.incremental.update import apply_delivery
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.catalog import run_sql
from tillhouse.plans.exports import export_marts
from tillhouse.plans.kpi_jobs import KPI_JOBS, run_kpi_job
from tillhouse.plans.refresh import full_refresh
from tillhouse.plans.validation import validate_extracts
from tillhouse.queries import QUERIES
from tillhouse.session import session_builder
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.extracts import load_extract_settings, open_extracts
from tillhouse.sources.ingest import ingest, profile_columns, warehouse_extracts
from tillhouse.sources.schemas import ExtractError
from tillhouse.sources.warehouse import (
    ConcurrentReleaseError,
    MissingTableError,
    Warehouse,
)
from tillhouse.star.reconcile import ReconciliationError
from tillhouse.streaming import nps, sales, settlement, users
from tillhouse.streaming.arrivals import Inbox

MAX_DISPLAY_ROWS = 100
# Failures that the data or the warehouse cause. Their messages say enough without a stack trace.
EXPECTED_ERRORS = (
    ExtractError,
    ConstraintError,
    ReconciliationError,
    MissingTableError,
    ConcurrentReleaseError,
)
STREAMS = {
    "users": users.follow_sessions,
    "nps": nps.follow_answers,
    "settlement": settlement.follow_settlements,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        return options.run(spark, options) or 0
    except EXPECTED_ERRORS as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store CSV extracts as typed tables and describe their columns."""
    tables = ingest(
        open_extracts(spark, options.extracts, verify=True),
        Warehouse(spark, options.warehouse),
    )
    _write_or_show(profile_columns(tables).orderBy("table_name", "column_name"))


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check the extracts against every rule. The exit status is 1 if any check fails."""
    validation = validate_extracts(spark, options.extracts)
    validation.report.orderBy("passed", "rule").show(MAX_DISPLAY_ROWS, truncate=80)
    validation.scorecard.orderBy("month").show(MAX_DISPLAY_ROWS, truncate=40)
    if options.warehouse:
        validation.export(Warehouse(spark, options.warehouse))
    failed = validation.failed_checks()
    print(f"{len(failed)} checks failed" if failed else "All checks passed")
    return 1 if failed else 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the star, the marts and their exports."""
    choices = {
        name: getattr(options, name) for name in ("strict", "by_month", "keep_extracts")
    }
    _write_or_show(full_refresh(spark, options.extracts, options.warehouse, **choices))


def _update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a later delivery of new and changed rows to the star, the marts and their exports."""
    former = warehouse_extracts(Warehouse(spark, options.warehouse))
    settings = load_extract_settings(spark, options.delivery, former.settings)
    delivery = read_delivery(spark, options.delivery, former.layout)
    _write_or_show(
        apply_delivery(spark, options.warehouse, delivery, settings).summary()
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export every mart and the all-time product ranking as CSV in a fixed row order."""
    export_marts(Warehouse(spark, options.warehouse))


def _kpi(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export one KPI from the stored star."""
    run_kpi_job(spark, options.warehouse, options.name)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the published tables and exports with the folders that hold them."""
    warehouse = Warehouse(spark, options.warehouse)
    for name in warehouse:
        print(name, *warehouse.folders(name).values(), sep="\t")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the extracts, the star and the marts."""
    _write_or_show(run_sql(spark, options.warehouse, options.statement), options.out)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one report, rule or model straight on the extracts."""
    _write_or_show(QUERIES[options.name](spark, options.extracts), options.out)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply arriving files to a stored result. The sales job takes its other tables from --extracts."""
    inbox = Inbox(spark, options.inbox, poll_interval=options.every)
    settings = load_extract_settings(spark, options.inbox)
    if options.name != "sales":
        query = STREAMS[options.name](inbox, options.warehouse, settings)
    elif options.extracts:
        query = sales.start_sales_stream(
            inbox, options.warehouse, open_extracts(spark, options.extracts, settings)
        )
    else:
        raise ExtractError("payment: the sales job needs --extracts")
    query.awaitTermination()


def _write_or_show(rows: DataFrame, folder: str | None = None) -> None:
    if folder:
        write_csv(rows, folder)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for folder in folders:
            subparser.add_argument(folder, help="a folder that all executors can reach")
        return subparser

    command(_ingest, "extracts", "warehouse")
    command(_validate, "extracts").add_argument(
        "--warehouse", help="publish the report and the scorecard there"
    )
    refresh = command(_refresh, "extracts", "warehouse")
    refresh.add_argument(
        "--strict", action="store_true", help="fail on rows that break a constraint"
    )
    refresh.add_argument(
        "--by-month",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="store each month of a fact apart",
    )
    refresh.add_argument(
        "--keep-extracts",
        action="store_true",
        help="store the extracts too, for later updates",
    )
    command(_update, "delivery", "warehouse")
    command(_export, "warehouse")
    command(_kpi, "warehouse").add_argument("name", choices=KPI_JOBS)
    command(_tables, "warehouse")
    sql = command(_sql, "warehouse")
    query = command(_query, "extracts")
    sql.add_argument("statement")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    for reader in (sql, query):
        reader.add_argument(
            "--out",
            help=f"write all rows to this new folder as CSV instead of showing {MAX_DISPLAY_ROWS}",
        )
    stream = command(_stream, "inbox", "warehouse")
    stream.add_argument("name", choices=["sales", *STREAMS])
    stream.add_argument(
        "--extracts", help="the folder with the payments, addresses and provinces"
    )
    stream.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    return parser
