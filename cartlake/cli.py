"""The command line: `python -m cartlake --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlake import tables
from cartlake.entities import ORDER_ITEMS, ORDERS, SILVER_ENTITIES
from cartlake.functions.dates import CALENDAR_END, CALENDAR_START
from cartlake.jobs import catalog, maintenance
from cartlake.jobs.bronze import IngestReport, ingest
from cartlake.jobs.gold import build_gold
from cartlake.jobs.refresh import refresh
from cartlake.jobs.silver import load_silver, rebuild_silver
from cartlake.marketplace import open_source
from cartlake.queries import catalogue
from cartlake.session import build_session
from cartlake.sources.lakehouse import Lakehouse
from cartlake.streaming import landing, monitors, upserts

# The exit status when all else went well, but a landing run or file was refused.
EXIT_REJECTED = 3

_TABLES = {spec.name: spec for spec in tables.ALL}
_SILVER_STREAMS = {f"silver_{entity.name}": entity for entity in SILVER_ENTITIES}
_STREAMS = (
    "landing_ingest",
    "fact_sales",
    "hourly_orders",
    "overdue_alerts",
    *_SILVER_STREAMS,
)

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.register:
        catalog.register_tables(_lake(spark, args), args.register)
    return args.command(spark, args) or 0


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the layer folders."""
    _lake(spark, args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new and changed landing files into bronze."""
    lake = _lake(spark, args)
    return _get_exit_code(
        ingest(
            lake, lake.landing(args.run_date), expected_runs=_expected_run_dates(args)
        )
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge bronze into the silver tables."""
    (rebuild_silver if args.rebuild else load_silver)(_lake(spark, args))


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star schema, or single gold tables, from silver."""
    specs = [_TABLES[name] for name in args.table] if args.table else tables.STAR_SCHEMA
    build_gold(
        _lake(spark, args), specs, args.clock, args.incremental, args.start, args.end
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run ingest, silver and gold, and show the standing reports."""
    lake = _lake(spark, args)
    report = refresh(
        lake,
        lake.landing(args.run_date),
        args.clock,
        _expected_run_dates(args),
        args.start,
        args.end,
    )
    for name, rows in report.reports.items():
        print(name)
        rows.show(truncate=False)
    return _get_exit_code(report.bronze)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, at an interval or until its input is drained."""
    lake = _lake(spark, args)
    match args.job:
        case "landing_ingest":
            query = landing.start_ingest(lake, lake, args.every)
        case "fact_sales":
            query = upserts.start_sales(
                lake,
                lake.bronze_stream(ORDERS),
                lake.bronze_stream(ORDER_ITEMS),
                args.every,
            )
        case "hourly_orders":
            query = monitors.start_hourly_orders(
                lake, lake.bronze_stream(ORDERS), args.every
            )
        case "overdue_alerts":
            query = monitors.start_overdue_alerts(
                lake, lake.bronze_stream(ORDERS), args.every
            )
        case name:
            entity = _SILVER_STREAMS[name]
            query = upserts.start_silver(
                lake, entity, lake.bronze_stream(entity), args.every
            )
    query.awaitTermination()


def _optimize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact tables and order them by their lookup columns."""
    specs = [_TABLES[name] for name in args.table or _TABLES]
    maintenance.optimize_tables(_lake(spark, args), specs, args.first, args.last)


def _files(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's files, and which of them no retained version needs."""
    table = _lake(spark, args).table(_TABLES[args.table])
    _save_or_show(maintenance.vacuum(table, timedelta(hours=args.retain_hours)), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the stored tables in the catalog and run a statement over them."""
    catalog.register_tables(_lake(spark, args), args.prefix)
    _save_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {name: getattr(args, name) for name in _get_query_options(args.function)}
    _save_or_show(args.function(spark, args.data_dir, **options), args)


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        spark, args.lake, open_source(spark, args.history) if args.history else None
    ).create_layers()


def _expected_run_dates(args: argparse.Namespace) -> list[date]:
    return [args.run_date] if args.run_date else []


def _get_exit_code(report: IngestReport) -> int:
    return (
        EXIT_REJECTED
        if report.refused_runs or not report.refused_files.isEmpty()
        else 0
    )


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.show, truncate=False)


def _utc_time(text: str) -> datetime:
    moment = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, object]:
    """A query's parameters after the session and the data folder, with their defaults."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(query).parameters.values())[2:]
    }


def _build_parser() -> argparse.ArgumentParser:
    def shared(*flags: str, **settings) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(*flags, **settings)
        return holder

    lake = shared("lake", help="base folder of the lakehouse")
    lake.add_argument(
        "--history", help="extract or lakehouse whose raw data counts as already loaded"
    )
    run_date = shared(
        "--run-date",
        type=date.fromisoformat,
        help="only this landing run (default: all)",
    )
    clock = shared(
        "--clock",
        type=_utc_time,
        help="time at which open orders are judged (default: now)",
    )
    register = shared(
        "--register",
        metavar="PREFIX",
        help="keep the tables in the schemas PREFIX_gold and so on",
    )
    calendar = shared(
        "--start",
        type=date.fromisoformat,
        default=CALENDAR_START,
        help="first day of the calendar",
    )
    calendar.add_argument(
        "--end",
        type=date.fromisoformat,
        default=CALENDAR_END,
        help="last day of the calendar",
    )
    output = shared(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    output.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(
        "cartlake", description="Load and query a marketplace lakehouse."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.set_defaults(register=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=[lake, *parents]
        )
        added.set_defaults(command=command)
        return added

    add(_init)
    add(_ingest, run_date, register)
    add(_silver, register).add_argument(
        "--rebuild", action="store_true", help="derive all rows again"
    )
    derived = [spec.name for spec in (*tables.STAR_SCHEMA, tables.ORDER_SUMMARY)]
    gold = add(_gold, clock, calendar, register)
    gold.add_argument("--table", action="append", choices=derived)
    gold.add_argument(
        "--incremental",
        action="store_true",
        help="derive only the rows touched since the last build",
    )
    add(_refresh, run_date, clock, calendar, register)
    stream = add(_stream, register)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--every", metavar="INTERVAL", help='such as "5 minutes"')
    optimize = add(_optimize, register)
    optimize.add_argument(
        "--table", action="append", choices=_TABLES, metavar="NAME", help="default: all"
    )
    for end in ("first", "last"):
        optimize.add_argument(
            f"--{end}", type=date.fromisoformat, help=f"{end} date partition to rewrite"
        )
    files = add(_files, output)
    files.add_argument("table", choices=_TABLES, metavar="table")
    files.add_argument(
        "--retain-hours", type=float, default=maintenance.RETENTION / timedelta(hours=1)
    )
    sql = add(_sql, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--prefix",
        default=catalog.DEFAULT_PREFIX,
        help="of the schema names (default: %(default)s)",
    )

    queries = commands.add_parser("query", help="Run a named query.").add_subparsers(
        required=True, metavar="name"
    )
    readers = {date: date.fromisoformat, datetime: _utc_time, type(None): str}
    for name, function in catalogue().items():
        query = queries.add_parser(
            name, help=function.__doc__.replace("%", "%%"), parents=[output]
        )
        query.set_defaults(command=_query, function=function)
        query.add_argument("data_dir", help="lakehouse or extract to read")
        for option, default in _get_query_options(function).items():
            flag = f"--{option.replace('_', '-')}"
            query.add_argument(
                flag,
                type=readers[type(default)],
                default=default,
                help="default: %(default)s",
            )
    return parser
