"""Command-line interface. All paths are passed as arguments and may be on any file system Spark supports."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import catalog
from macropanel.functions.calendar import STANDARD_CALENDAR, Calendar
from macropanel.plans.backlog import EMPTY, LOADED
from macropanel.plans.daily import publish_store, run_daily
from macropanel.plans.derive import DERIVED_TABLES, write_derived
from macropanel.plans.labels import repair_labels
from macropanel.plans.load import Loader
from macropanel.registry import named_queries
from macropanel.schemas import (
    CONTINENTS,
    COUNTRIES,
    DECADE_AVERAGES,
    INDICATORS,
    MAIN,
    OBSERVATIONS,
    RESPONSES,
    Table,
)
from macropanel.session import build_session
from macropanel.sinks.catalog_table import register_views
from macropanel.sinks.database import Database
from macropanel.sinks.spreadsheet import export_series
from macropanel.sinks.store import Store
from macropanel.sources.fetch import fetch_run, page_outcomes
from macropanel.sources.service import (
    CONNECTIONS,
    PAUSE_SECONDS,
    TIMEOUT_SECONDS,
    RemoteService,
)
from macropanel.sources.tables import read_table
from macropanel.streaming.landing import FILES_PER_BATCH, read_landing
from macropanel.streaming.refresh import MAIN_WITH_LINEAGE, refresh
from macropanel.streaming.sinks import list_merged_journal_dirs

log = logging.getLogger("macropanel")

PASSWORD_ENV_VAR = "MACROPANEL_DB_PASSWORD"
DEFAULT_CATALOGS = {
    COUNTRIES: catalog.default_countries,
    INDICATORS: catalog.default_indicators,
    CONTINENTS: catalog.default_continents,
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    exit_code = options.command(spark or build_session(), options) or 0
    log.info(
        "ended with code %d after %.1f seconds",
        exit_code,
        time.monotonic() - start_time,
    )
    return exit_code


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the daily job: fetch a new run, load it, and publish the changes if --url is set."""
    report = run_daily(
        _load_catalog(spark, options, COUNTRIES),
        _load_catalog(spark, options, INDICATORS),
        _build_service(options),
        options.landing,
        _build_loader(spark, options),
        options.run_at,
        tuple(options.years),
        _build_database(spark, options) if options.url else None,
        options.retry_failed,
    )
    return _report_runs(report)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch every catalog series into the landing folder."""
    responses = fetch_run(
        _load_catalog(spark, options, COUNTRIES),
        _load_catalog(spark, options, INDICATORS),
        _build_service(options),
        options.landing,
        options.run_at,
        tuple(options.years),
        options.retry_failed,
    )
    print(f"run {options.run_at.isoformat()}")
    page_outcomes(responses).groupBy("outcome").agg(
        F.count("*").alias("pages"), F.sum("records").alias("records")
    ).show()


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load responses from the landing folder. Exits with 1 unless the latest run was fully loaded."""
    return _report_runs(
        _build_loader(spark, options).load_responses(
            _read_parquet(spark, options.landing, RESPONSES)
        )
    )


def _load_extracts(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load flat extracts from the landing folder. Exits with 1 unless the latest run was fully loaded."""
    return _report_runs(
        _build_loader(spark, options).load_extracts(
            _read_parquet(spark, options.landing, OBSERVATIONS)
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream newly landed responses into the store, including late-arriving ones."""
    responses = read_landing(spark, options.landing, RESPONSES, options.files_per_batch)
    continents = _load_catalog(spark, options, CONTINENTS)
    refresh(
        responses,
        Store(spark, options.store),
        continents,
        _read_initial_panel(spark, options),
        _build_calendar(options),
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute the derived tables from the full main table."""
    with _open_existing_store(spark, options).commit() as transaction:
        write_derived(
            transaction, transaction.read(MAIN), (*DERIVED_TABLES, DECADE_AVERAGES)
        )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the names, continents, decades and periods in the main table."""
    store = _open_existing_store(spark, options)
    catalogs = [
        _load_catalog(spark, options, table)
        for table in (COUNTRIES, INDICATORS, CONTINENTS)
    ]
    store.replace(
        {
            MAIN_WITH_LINEAGE: repair_labels(
                store.read(MAIN_WITH_LINEAGE), *catalogs, _build_calendar(options)
            )
        }
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact all updates into their base tables to speed up reads."""
    _open_existing_store(spark, options).compact()


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the store's obsolete folders, which are safe to delete while no job is using the store."""
    store = _open_existing_store(spark, options)
    for folder in store.unused_folders() + list_merged_journal_dirs(store):
        print(folder)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the store's tables into a relational database."""
    for table_name, changed_count in publish_store(
        _open_existing_store(spark, options), _build_database(spark, options)
    ).items():
        print(f"{table_name}: {changed_count} rows changed")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the main table as CSV with one column per year, and print the output folder."""
    print(
        export_series(
            _open_existing_store(spark, options).read(MAIN),
            options.output,
            tuple(options.years),
        )
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the store's tables."""
    register_views(_open_existing_store(spark, options))
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = named_queries()[options.name]
    output_kwargs = (
        {"output_dir": options.work_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, options.data, **output_kwargs), options)


def _open_existing_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    store = Store(spark, options.store)
    if not store.tables:
        raise SystemExit(f"there is no store at {options.store}")
    return store


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def _load_catalog(
    spark: SparkSession, options: argparse.Namespace, table: Table
) -> DataFrame:
    return (
        read_table(spark, options.catalogs, table)
        if options.catalogs
        else DEFAULT_CATALOGS[table](spark)
    )


def _read_initial_panel(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    return (
        _read_parquet(spark, options.start_from, MAIN) if options.start_from else None
    )


def _build_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    store = Store(spark, options.store)
    continents = _load_catalog(spark, options, CONTINENTS)
    return Loader(
        store,
        continents,
        _read_initial_panel(spark, options),
        options.derive_from,
        _build_calendar(options),
    )


def _build_calendar(options: argparse.Namespace) -> Calendar:
    return Calendar(options.earliest_year, options.period_edges, options.period_labels)


def _build_service(options: argparse.Namespace) -> RemoteService:
    return RemoteService(
        options.service, options.connections, options.timeout, options.pause
    )


def _build_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return Database(
        spark,
        options.url,
        {name: value for name, value in credentials.items() if value},
    )


def _report_runs(runs: DataFrame) -> int:
    # Sort empty loads last within each run: late-arriving data with no values does not reflect the run's status.
    sorted_runs = runs.orderBy(
        F.desc("run_at"), F.col("status") == EMPTY, F.desc("load")
    )
    sorted_runs.show(MAX_DISPLAY_ROWS)
    latest_run = sorted_runs.first()
    return 0 if latest_run and latest_run.status == LOADED else 1


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.format(options.format).option("header", True).save(options.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    store_args = _build_parent_parser(
        "--store", required=True, help="folder of the stored tables"
    )
    landing_args = _build_parent_parser(
        "--landing", required=True, help="Parquet folder in which deliveries land"
    )
    catalog_args = _build_parent_parser(
        "--catalogs",
        help="folder with countries, indicators and continent_map; default: built in",
    )
    derive_args = _build_parent_parser(
        "--derive-from",
        choices=["run", "table"],
        default="run",
        help="basis of the derived tables",
    )
    year_args = _build_parent_parser(
        "--years",
        nargs=2,
        type=int,
        default=catalog.TRACKED_YEARS,
        metavar=("FIRST", "LAST"),
    )
    auth_args = _build_parent_parser(
        "--user", help=f"database user; the password is read from {PASSWORD_ENV_VAR}"
    )

    fetch_args = _build_parent_parser(
        "--service", required=True, help="base URL of the statistics service"
    )
    fetch_args.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="an earlier run to complete",
    )
    fetch_args.add_argument(
        "--retry-failed",
        action="store_true",
        help="ask again for the pages that failed in that run",
    )
    fetch_args.add_argument(
        "--connections",
        type=int,
        default=CONNECTIONS,
        help="requests at a time; each one pauses",
    )
    fetch_args.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="seconds per request"
    )
    fetch_args.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, help="seconds between requests"
    )

    seed_args = _build_parent_parser(
        "--start-from", help="Parquet panel that an empty store starts from"
    )

    calendar_args = _build_parent_parser(
        "--earliest-year", type=int, default=STANDARD_CALENDAR.earliest_year
    )
    calendar_args.add_argument(
        "--period-edges",
        nargs="+",
        type=int,
        default=STANDARD_CALENDAR.edges,
        metavar="YEAR",
    )
    calendar_args.add_argument(
        "--period-labels", nargs="+", default=STANDARD_CALENDAR.labels, metavar="LABEL"
    )

    output_args = _build_parent_parser(
        "--output",
        help="new folder for the whole result; default: print its first rows",
    )
    output_args.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(prog="macropanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=parents,
            **kwargs,
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run",
        _run,
        fetch_args,
        year_args,
        landing_args,
        store_args,
        catalog_args,
        seed_args,
        derive_args,
        calendar_args,
        auth_args,
    )
    run_parser.add_argument(
        "--url", help="JDBC address of a database to keep up to date"
    )
    add_command("fetch", _fetch, fetch_args, year_args, landing_args, catalog_args)
    add_command(
        "load",
        _load,
        landing_args,
        store_args,
        catalog_args,
        seed_args,
        derive_args,
        calendar_args,
    )
    add_command(
        "load-extracts",
        _load_extracts,
        landing_args,
        store_args,
        catalog_args,
        seed_args,
        derive_args,
        calendar_args,
    )
    refresh_parser = add_command(
        "refresh",
        _refresh,
        landing_args,
        store_args,
        catalog_args,
        seed_args,
        calendar_args,
    )
    refresh_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    add_command("rebuild", _rebuild, store_args)
    add_command("repair", _repair, store_args, catalog_args, calendar_args)
    add_command("compact", _compact, store_args)
    add_command("unused", _unused, store_args)
    add_command("publish", _publish, store_args, auth_args).add_argument(
        "--url", required=True, help="JDBC address"
    )
    add_command("export", _export, store_args, year_args).add_argument(
        "--output", required=True, help="folder of the exports"
    )
    add_command("sql", _sql, store_args, output_args).add_argument("statement")
    query_help = "\n".join(
        f"{name:28}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in named_queries().items()
    )
    query_parser = add_command(
        "query",
        _query,
        output_args,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of those listed below",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--work-dir",
        help="folder for the tables, models and stream progress that the query writes",
    )
    return parser


def _build_parent_parser(flag: str, **kwargs) -> argparse.ArgumentParser:
    """Create a parent parser for options shared between subcommands, with ``flag`` as its first option."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser
