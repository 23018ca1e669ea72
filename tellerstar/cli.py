"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerstar.catalog import get_named_queries
from tellerstar.functions.draws import DEFAULT_SEED
from tellerstar.plans import (
    defects,
    deliveries,
    incremental,
    refresh,
    replay,
    restatement,
    retention,
    staging,
)
from tellerstar.plans.star_load import Period
from tellerstar.quality import audit
from tellerstar.quality.integrity import IntegrityError
from tellerstar.quality.reconciliation import quarantine_summary
from tellerstar.schema import CRM_FEED, STAGING_TABLES, STAR_TABLES, TRANSACTION_FEED
from tellerstar.session import build_session
from tellerstar.sources.csv_files import CsvExport, write_csv
from tellerstar.sources.tables import open_staging, open_star, read_table
from tellerstar.sources.warehouse import Warehouse
from tellerstar.streaming import ingest, monitors, tracking
from tellerstar.streaming.job import StreamJob, read_feed

logger = logging.getLogger("tellerstar")

Command = Callable[[SparkSession, Namespace], None]

EXPORTABLE_TABLES = {table.name: table for table in (*STAGING_TABLES, *STAR_TABLES)}

# Streaming jobs that depend only on the transaction feed and the star schema.
FEED_STREAMS = {
    "clean": lambda feed, star: ingest.clean_transactions(feed, star.clients),
    "upsert-facts": ingest.upsert_facts,
    "segment-totals": lambda feed, star: monitors.segment_totals(feed, star.clients),
    "failure-rate": lambda feed, star: monitors.channel_failure_rate(feed),
    "quality": lambda feed, star: monitors.build_quality_monitor_job(
        feed, star.clients
    ),
    "velocity": lambda feed, star: monitors.build_velocity_alerts_job(feed),
    "settlements": lambda feed, star: tracking.build_pending_settlement_job(feed),
}

ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--source": {
        "help": "the warehouse or folder of Parquet tables to read (default: --warehouse)"
    },
    "--data": {"required": True, "help": "a warehouse, or a folder of Parquet tables"},
    "--clients": {"required": True, "help": "the CRM's file or folder"},
    "--transactions": {"required": True, "help": "the payment system's file or folder"},
    "--to": {
        "required": True,
        "help": "the folder to deliver to; an earlier delivery there is replaced",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day whose facts stay",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "default": Period.first_day,
        "help": "of the calendar (%(default)s)",
    },
    "--last-day": {
        "type": date.fromisoformat,
        "default": Period.last_day,
        "help": "of the calendar (%(default)s)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day on which ages are taken (default: today)",
    },
    "--seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "decides which rows get a defect (%(default)s)",
    },
    "--every": {
        "help": "keep running with a batch this often, such as '1 minute' (default: catch up and stop)"
    },
    "--keep": {
        "type": int,
        "required": True,
        "help": "how many of the latest releases must stay readable",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "an option of the query",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of printing its first rows"
    },
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows to print (%(default)s)",
    },
    "table": {"choices": EXPORTABLE_TABLES},
    "stream": {"choices": FEED_STREAMS},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "statement": {"help": "Spark SQL over the published tables"},
}

_EXPORT_ARGS = ("--warehouse", "--clients", "--transactions")
_TABLE_ARGS = ("--warehouse", "--source")
_PERIOD_ARGS = ("--first-day", "--last-day")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``ARGUMENTS`` keys. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        _commands[name] = handler, arguments
        return handler

    return register


@command("refresh", *_EXPORT_ARGS, *_PERIOD_ARGS, "--rows")
def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild every table from the two CSV exports, or resume an interrupted refresh."""
    target = Warehouse(spark, args.warehouse)
    release = refresh.full_refresh(
        target, args.clients, args.transactions, _get_period(args)
    )
    _show_results(args, refresh.table_counts(release), quarantine_summary(release))


@command("check-exports", *_EXPORT_ARGS, "--rows")
def run_check_exports(spark: SparkSession, args: Namespace) -> None:
    """Quarantine and list the CSV records that staging would reject, without loading the valid ones."""
    table_paths = zip(STAGING_TABLES, (args.clients, args.transactions))
    exports = {table: CsvExport.from_files(spark, path) for table, path in table_paths}
    _show_results(
        args,
        staging.rejected_records(
            staging.validate_exports(Warehouse(spark, args.warehouse), exports)
        ),
    )


@command("stage", *_EXPORT_ARGS, "--rows")
def run_stage(spark: SparkSession, args: Namespace) -> None:
    """Recreate the tables and load the two CSV exports into staging."""
    target = Warehouse(spark, args.warehouse)
    release = staging.load_staging(target, args.clients, args.transactions)
    _show_results(
        args,
        staging.load_report(release),
        staging.rejected_records(release),
        release.read(staging.PREVIEW),
    )


@command("clean", *_TABLE_ARGS, "--rows")
def run_clean(spark: SparkSession, args: Namespace) -> None:
    """Profile and clean the staging tables."""
    release = refresh.run_cleaning(
        Warehouse(spark, args.warehouse), *open_staging(spark, _get_source(args))
    )
    _show_results(
        args, release.read(audit.STAGING_PROFILE), release.read(audit.CLEANING_SUMMARY)
    )


@command("load", *_TABLE_ARGS, *_PERIOD_ARGS, "--rows")
def run_load(spark: SparkSession, args: Namespace) -> None:
    """Clean the staging tables and reload the star schema, quarantining rows that violate a constraint."""
    release = refresh.reload_star(
        Warehouse(spark, args.warehouse),
        *open_staging(spark, _get_source(args)),
        _get_period(args),
    )
    _show_results(args, refresh.table_counts(release), quarantine_summary(release))


@command("load-strictly", *_TABLE_ARGS, *_PERIOD_ARGS, "--rows")
def run_load_strictly(spark: SparkSession, args: Namespace) -> None:
    """Like load, but fail and leave the published star schema unchanged if any row violates a constraint."""
    target = Warehouse(spark, args.warehouse)
    outcome = refresh.reload_star_strictly(
        target, *open_staging(spark, _get_source(args)), _get_period(args)
    )
    _show_results(args, outcome)
    if not outcome.first().publie:
        raise IntegrityError("some rows break a constraint")


@command("apply-feeds", *_TABLE_ARGS, "--clients", "--transactions", "--rows")
def run_apply_feeds(spark: SparkSession, args: Namespace) -> None:
    """Merge the two Parquet feeds into the star schema."""
    target = Warehouse(spark, args.warehouse)
    star = open_star(spark, _get_source(args))
    release = incremental.incremental_refresh(
        target, star, args.clients, args.transactions
    )
    _show_results(args, release.read(incremental.MERGE_COUNTS))


@command("replay", "--warehouse", "--last-day", "--rows")
def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Extend the calendar and load the quarantined transaction messages that are now valid."""
    outcomes = replay.replay_quarantine(Warehouse(spark, args.warehouse), args.last_day)
    _show_results(args, outcomes.groupBy("etat").count().orderBy("etat"))


@command("purge", "--warehouse", "--cutoff", "--rows")
def run_purge(spark: SparkSession, args: Namespace) -> None:
    """Archive facts dated before the cutoff and erase clients with no remaining facts."""
    _show_results(
        args,
        refresh.table_counts(
            retention.purge(Warehouse(spark, args.warehouse), args.cutoff)
        ),
    )


@command("reports", *_TABLE_ARGS, "--as-of", "--rows")
def run_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten standard reports and print their control totals."""
    target = Warehouse(spark, args.warehouse)
    star = open_star(spark, _get_source(args))
    _show_results(
        args,
        deliveries.control_totals(
            deliveries.publish_reports(target, star, args.as_of or date.today())
        ),
    )


@command("restate", *_TABLE_ARGS, "--transactions", "--rows")
def run_restate(spark: SparkSession, args: Namespace) -> None:
    """Merge the Parquet transaction feed, restate the stored monthly report, and print the months that changed."""
    target = Warehouse(spark, args.warehouse)
    star = open_star(spark, _get_source(args))
    feed = spark.read.schema(TRANSACTION_FEED.schema).parquet(args.transactions)
    release = restatement.restate_monthly_report(target, star, feed)
    _show_results(args, release.read(restatement.MOVED_MONTHS).orderBy("annee", "mois"))


@command("extract", "--data", "--to")
def run_extract(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema as one denormalised table, partitioned by year and month."""
    deliveries.write_flat_extract(open_star(spark, args.data), args.to)


@command("export", "table", "--data", "--to")
def run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a table as a folder of CSV files."""
    write_csv(read_table(spark, args.data, EXPORTABLE_TABLES[args.table]), args.to)


@command("dirty-exports", "--data", "--to", "--seed")
def run_dirty_exports(spark: SparkSession, args: Namespace) -> None:
    """Generate two dirty CSV exports from a star schema for testing a refresh, and print their paths."""
    exports = defects.build_dirty_exports(open_star(spark, args.data), seed=args.seed)
    print(*deliveries.export_sources(exports, args.to), sep="\n")


@command("stream", "stream", *_TABLE_ARGS, "--transactions", "--every")
def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a stream over the Parquet transaction feed."""
    feed = read_feed(spark, args.transactions, TRANSACTION_FEED)
    _run_stream(
        spark,
        args,
        FEED_STREAMS[args.stream](feed, open_star(spark, _get_source(args))),
    )


@command("stream-orphans", *_TABLE_ARGS, "--clients", "--transactions", "--every")
def run_stream_orphans(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a stream that buffers orphan transactions until their clients arrive in the CRM feed."""
    feeds = read_feed(spark, args.transactions, TRANSACTION_FEED), read_feed(
        spark, args.clients, CRM_FEED
    )
    _run_stream(
        spark,
        args,
        tracking.build_orphan_release_job(
            *feeds, open_star(spark, _get_source(args)).clients
        ),
    )


@command("stream-files", "--warehouse", "--transactions", "--every")
def run_stream_files(spark: SparkSession, args: Namespace) -> None:
    """Start or resume staging the transaction CSV files that land in a folder."""
    _run_stream(spark, args, ingest.stage_csv(spark, args.transactions))


@command("query", "name", "--data", "--set", "--output", "--rows")
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query without modifying the source data."""
    options = dict(map(_parse_option, args.set))
    _write_or_show(args, get_named_queries()[args.name](spark, args.data, **options))


@command("sql", "statement", "--warehouse", "--output", "--rows")
def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the latest release."""
    Warehouse(spark, args.warehouse).current().create_views()
    _write_or_show(args, spark.sql(args.statement))


@command("compact", "table", "--warehouse")
def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that merges have left in a table."""
    draft = Warehouse(spark, args.warehouse).draft()
    draft.compact(args.table)
    draft.publish()


@command("expired", "--warehouse", "--keep")
def run_expired(spark: SparkSession, args: Namespace) -> None:
    """Print the folders referenced only by expired releases. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).expired_folders(args.keep):
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code, which is 1 if an integrity check blocked publishing."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except IntegrityError as error:
        logger.error("nothing was published: %s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tellerstar",
        description="Build, check and query a bank's star schema on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _parse_option(assignment: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to an int, float or date and falling back to a string."""
    name, _, raw_value = assignment.partition("=")
    for parse in (int, float, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(raw_value)
    return name, raw_value


def _get_source(args: Namespace) -> str:
    return args.source or args.warehouse


def _get_period(args: Namespace) -> Period:
    return Period(args.first_day, args.last_day)


def _run_stream(spark: SparkSession, args: Namespace, job: StreamJob) -> None:
    target = Warehouse(spark, args.warehouse)
    if args.every:
        job.start(target, args.every).awaitTermination()
    else:
        logger.info(
            "%s has caught up in release %d", job.name, job.catch_up(target).number
        )


def _show_results(args: Namespace, *results: DataFrame) -> None:
    for result in results:
        result.show(args.rows, truncate=200)


def _write_or_show(args: Namespace, result: DataFrame) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show_results(args, result)
