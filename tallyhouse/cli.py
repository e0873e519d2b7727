"""Build and query a warehouse of users and their transactions."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame

from tallyhouse import tables
from tallyhouse.analytics import audits, integrity, questions
from tallyhouse.days import Days
from tallyhouse.jobs import clean, ingest, load, publish, restate, roster, runs
from tallyhouse.plans import catalog
from tallyhouse.plans.inputs import build_control_report
from tallyhouse.session import create_session
from tallyhouse.sources.csv_tables import CsvTables
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.lake import Lake
from tallyhouse.sources.landing import Exports
from tallyhouse.streaming.alerts import stream_deposit_alerts
from tallyhouse.streaming.curated import stream_tables
from tallyhouse.streaming.feed import Feed, await_all
from tallyhouse.streaming.ingest import stream_ingest
from tallyhouse.views import CuratedView, read_tables

Command = Callable[[Lake, Namespace], DataFrame | None]

_STAR_TABLES = {table.name: table for table in tables.STAR_SCHEMA}
_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ONE_OF = {"metavar": "NAME", "help": "one of: %(choices)s"}
_ARGUMENTS = {
    "landing": {"help": "folder with one folder of CSV files per source table"},
    "extracts": {"help": "folder of typed Parquet extracts"},
    "folder": {"help": "folder of CSV tables"},
    "inbox": {
        "help": "folder in which Parquet files arrive, in one folder per source table"
    },
    "statement": {"help": "a Spark SQL query"},
    "question": {**_ONE_OF, "choices": list(questions.QUESTIONS)},
    "report": {**_ONE_OF, "choices": list(catalog.REPORTS)},
    "dates": {**_DAY, "nargs": "*", "help": "the report's day or range, if it has one"},
    "--extracts": {"help": "read these Parquet extracts instead of the lake"},
    "--earlier": {
        "metavar": "EXTRACTS",
        "help": "the extracts that the tables were loaded from",
    },
    "--csv": {"metavar": "FOLDER", "help": "compare with these CSV tables instead"},
    "--tables": {
        **_ONE_OF,
        "nargs": "+",
        "choices": _STAR_TABLES,
        "default": list(_STAR_TABLES),
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--order-column": {
        "metavar": "NAME",
        "help": "orders the records, instead of their places",
    },
    "--first": {**_DAY, "required": True, "help": "first day"},
    "--last": {**_DAY, "required": True, "help": "last day, included"},
    "--day": {**_DAY, "required": True, "help": "the day"},
    "--since": {
        **_DAY,
        "default": date.min,
        "help": "first day (default: all earlier days)",
    },
    "--days-per-load": {
        "type": int,
        "default": 1,
        "metavar": "N",
        "help": "days loaded at once",
    },
    "--threshold": {
        "type": int,
        "default": questions.FREQUENT_DEPOSITS,
        "help": "deposit count",
    },
    "--user": {"help": "a single user id"},
    "--whole-day": {
        "action": "store_true",
        "help": "count deposits to the end of the day",
    },
    "--every": {"help": "keep running at an interval such as '10 minutes'"},
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "split a backlog into batches",
    },
    "--keep-column": {
        "nargs": 2,
        "action": "append",
        "metavar": ("NAME", "TYPE"),
        "help": "an undeclared column to keep, with its type in the files",
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "rows to print (default: %(default)s)",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write all rows to this new folder as Parquet",
    },
}
_CSV = ("--multiline", "--order-column")
_RESULT = ("--rows", "--output")
_FEED = ("inbox", "--every", "--files-per-batch")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand handler. Its docstring is the help text, and its result is printed.

    An option in square brackets is optional for this command, even if other commands require it.
    """

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("etl", "landing", *_CSV, "--first", "--last")
def _etl(lake: Lake, args: Namespace) -> None:
    """Run the full ETL pipeline on the CSV exports."""
    runs.run_etl(lake, _build_exports(lake, args), args.first, args.last)


@_command("ingest", "landing", *_CSV, "--since")
def _ingest(lake: Lake, args: Namespace) -> None:
    """Ingest the CSV exports into the raw layer."""
    ingest.ingest_exports(lake, _build_exports(lake, args), Days.since(args.since))


@_command("clean", "--extracts", "--first", "--last")
def _clean(lake: Lake, args: Namespace) -> None:
    """Clean a date range and write it to the trusted layer."""
    clean.clean_tables(
        lake, _get_raw_source(lake, args), Days.between(args.first, args.last)
    )


@_command("backfill", "--extracts", "--first", "--last")
def _backfill(lake: Lake, args: Namespace) -> None:
    """Clean and load a date range in one pass."""
    runs.backfill(lake, _get_raw_source(lake, args), args.first, args.last)


@_command("load-day", "--extracts", "--day")
def _load_day(lake: Lake, args: Namespace) -> None:
    """Clean and load one event date."""
    runs.load_day(lake, _get_raw_source(lake, args), args.day)


@_command("catch-up", "--extracts", "--first", "--last", "--days-per-load")
def _catch_up(lake: Lake, args: Namespace) -> None:
    """Load a date range day by day or in chunks, resuming from the first incomplete day."""
    runs.run_daily_loads(
        lake, _get_raw_source(lake, args), args.first, args.last, args.days_per_load
    )


@_command("apply-batch", "extracts", "--day")
def _apply_batch(lake: Lake, args: Namespace) -> None:
    """Apply one day's batch, including late-arriving rows."""
    restate.apply_batch(lake, Extracts(lake.spark, args.extracts), args.day)


@_command("load-transactions", "landing", *_CSV)
def _load_transactions(lake: Lake, args: Namespace) -> None:
    """Load only the deposit and withdrawal exports into their fact tables."""
    runs.load_transaction_exports(lake, _build_exports(lake, args))


@_command("update-roster", "--extracts")
def _update_roster(lake: Lake, args: Namespace) -> None:
    """Load an updated roster and backfill history for its new users."""
    roster.update_roster(lake, _get_raw_source(lake, args))


@_command("quarantine-lines", "landing", *_CSV, *_RESULT)
def _quarantine_lines(lake: Lake, args: Namespace) -> DataFrame:
    """Quarantine the export lines rejected by cleaning, and count them by reason."""
    clean.quarantine_exports(lake, _build_exports(lake, args))
    return _count_quarantine_reasons(lake, tables.REJECTED_LINES)


@_command("quarantine-rows", "extracts", *_RESULT)
def _quarantine_rows(lake: Lake, args: Namespace) -> DataFrame:
    """Quarantine the extract rows rejected by cleaning, and count them by reason."""
    clean.quarantine_rows(lake, Extracts(lake.spark, args.extracts))
    return _count_quarantine_reasons(lake, tables.REJECTED_ROWS)


@_command("publish", "--since")
def _publish(lake: Lake, args: Namespace) -> None:
    """Refresh the reporting dimensions, the user profile and the user sketches."""
    publish.publish_reporting_tables(lake, Days.since(args.since))


@_command("publish-changes", "extracts", "--since")
def _publish_changes(lake: Lake, args: Namespace) -> None:
    """Publish each batch's inserts, updates and deletes for the transaction fact tables."""
    publish.publish_change_feed(
        lake, Extracts(lake.spark, args.extracts), Days.since(args.since)
    )


@_command("publish-dense", "--first", "--last")
def _publish_dense(lake: Lake, args: Namespace) -> None:
    """Publish the dense snapshot, with one row per user per day, for a date range."""
    publish.publish_dense_snapshot(
        lake, lake.trusted, lake.curated, args.first, args.last
    )


@_command("export", "folder")
def _export(lake: Lake, args: Namespace) -> None:
    """Write the star schema as CSV."""
    publish.export_csv(lake.curated, CsvTables(lake.spark, args.folder))


@_command("import", "folder", "[--last]")
def _import(lake: Lake, args: Namespace) -> None:
    """Import a CSV star schema and mark it loaded through --last (default: its latest date)."""
    load.import_star_schema(lake, CsvTables(lake.spark, args.folder), args.last)


@_command("stream-ingest", *_FEED)
def _stream_ingest(lake: Lake, args: Namespace) -> None:
    """Append incoming export lines to the raw layer."""
    await_all(stream_ingest(lake, _build_feed(lake, args)))


@_command("stream-tables", *_FEED, "--tables", "--earlier", "--keep-column")
def _stream_tables(lake: Lake, args: Namespace) -> None:
    """Incrementally update all or selected star schema tables from incoming rows."""
    targets = {_STAR_TABLES[name] for name in args.tables}
    historical_extracts = Extracts(lake.spark, args.earlier) if args.earlier else None
    feed = _build_feed(lake, args, added_columns=dict(args.keep_column or ()))
    await_all([stream_tables(lake, feed, targets, earlier=historical_extracts)])


@_command("stream-alerts", *_FEED, "--threshold")
def _stream_alerts(lake: Lake, args: Namespace) -> None:
    """Raise an alert when a user's daily deposit count reaches the threshold."""
    await_all(
        [
            stream_deposit_alerts(
                lake, _build_feed(lake, args), lake.trusted, args.threshold
            )
        ]
    )


@_command(
    "ask",
    "question",
    "[--day]",
    "--whole-day",
    "--since",
    "--threshold",
    "--user",
    *_RESULT,
)
def _ask(lake: Lake, args: Namespace) -> DataFrame:
    """Answer one of the standard questions. Logins are counted from --since to --day."""
    if not args.day and args.question not in questions.UNDATED_QUESTIONS:
        raise SystemExit(f"{args.question} needs --day")
    _require_loaded(lake)
    day = args.day or date.max
    parameters = questions.Parameters(
        day, (args.since, day), args.threshold, args.user, args.whole_day
    )
    query = questions.QUESTIONS[args.question]
    return query(
        lambda name: lake.curated.strict().read(_STAR_TABLES[name]), parameters
    )


@_command("report", "report", "dates", "--extracts", *_RESULT)
def _report(lake: Lake, args: Namespace) -> DataFrame:
    """Run a report, an audit or a model."""
    query = catalog.REPORTS[args.report]
    if query in catalog.EXTRACT_ONLY_REPORTS and not args.extracts:
        raise SystemExit(f"{args.report} needs --extracts")
    if not args.extracts:
        _require_loaded(lake)
    _spark, _source, *date_params = signature(query).parameters
    if len(args.dates) not in (0, len(date_params)):
        raise SystemExit(
            f"{args.report} takes {' and '.join(date_params) or 'no dates'}"
        )
    return query(lake.spark, args.extracts or lake.root.path, *args.dates)


@_command("sql", "statement", *_RESULT)
def _sql(lake: Lake, args: Namespace) -> DataFrame:
    """Run SQL on the star schema."""
    publish.register_views(lake.spark, lake.curated)
    return lake.spark.sql(args.statement)


@_command("totals", *_RESULT)
def _totals(lake: Lake, _args: Namespace) -> DataFrame:
    """Show the control totals, latest day first."""
    return build_control_report(lake).orderBy(
        ["day", "table_name"], ascending=[False, True]
    )


@_command("check")
def _check(lake: Lake, _args: Namespace) -> None:
    """Validate the star schema's keys and integrity rules, and fail on any violation."""
    results = integrity.check_star_schema(read_tables(lake.curated, tables.STAR_SCHEMA))
    failed_checks = results.where("violations > 0").collect()
    if failed_checks:
        messages = (
            f"{row.table_name}: {row.violations} rows break {row.rule}"
            for row in failed_checks
        )
        raise SystemExit("\n".join(messages))


@_command("compare", "--csv", *_RESULT)
def _compare(lake: Lake, args: Namespace) -> DataFrame:
    """List the dates where the star schema differs from a rebuild from the trusted layer."""
    if args.csv:
        reference = CsvTables(lake.spark, args.csv)
        compared_tables = load.IMPORTED_TABLES
    else:
        reference = CuratedView(lake.trusted)
        compared_tables = tables.STAR_SCHEMA
    diff_df = audits.diff_curated_tables(
        read_tables(lake.curated, compared_tables),
        read_tables(reference, compared_tables),
    )
    return diff_df.orderBy("table_name", "day")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.run(Lake(create_session(args.local), args.lake), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            arg_name = argument.strip("[]")
            overrides = {} if arg_name == argument else {"required": False}
            subparser.add_argument(arg_name, **(_ARGUMENTS[arg_name] | overrides))
    return parser


def _require_loaded(lake: Lake) -> None:
    """Exit if the curated layer does not exist.

    Missing partitions read as empty, so a mistyped lake path would otherwise return zeros.
    """
    if not lake.curated.folder.exists():
        raise SystemExit(f"Nothing has been loaded into {lake.root.path}")


def _build_exports(lake: Lake, args: Namespace) -> Exports:
    return Exports(lake.spark, args.landing, args.multiline, args.order_column)


def _get_raw_source(lake: Lake, args: Namespace) -> tables.TableSource:
    return Extracts(lake.spark, args.extracts) if args.extracts else lake.raw


def _build_feed(lake: Lake, args: Namespace, **options) -> Feed:
    return Feed(lake.spark, args.inbox, args.every, args.files_per_batch, **options)


def _count_quarantine_reasons(lake: Lake, table: tables.Table) -> DataFrame:
    group_columns = ("table_name", "reason")
    return (
        lake.quarantine.read(table)
        .groupBy(*group_columns)
        .count()
        .orderBy(*group_columns)
    )
