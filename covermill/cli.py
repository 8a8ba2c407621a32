"""Run jobs and named queries against an insurance data lake."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from pprint import pformat
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from covermill.functions.times import utc_now
from covermill.named_queries import named_queries, parse_parameters
from covermill.plans.customers.maintenance import upsert_customers
from covermill.plans.customers.mixed_files import select_customers, read_mixed_files
from covermill.plans.customers.retention import purge_lapsed_customers
from covermill.plans.enrichment.age_reports import build_report_from_files
from covermill.plans.enrichment.enrich import enrich_and_store
from covermill.plans.extracts.cleaning import UnloadableFileError, clean_and_merge
from covermill.plans.extracts.feeds import (
    FeedLocations,
    select_accepted_records,
    validate_feeds,
    read_feeds,
)
from covermill.plans.extracts.publishing import curate_and_publish
from covermill.plans.extracts.recovery import read_quarantine, replay_quarantine
from covermill.plans.nightly import NightlyRun, run_nightly
from covermill.plans.published.sql import run_sql, publish_deliveries
from covermill.plans.records.covers import upsert_covers
from covermill.plans.records.maintenance import (
    append_new,
    read_history,
    reload_dates,
    store_by_date,
)
from covermill.plans.records.reports import compute_daily_volume
from covermill.schemas import (
    CHAT_MESSAGE,
    CUSTOMER,
    LINES,
    STATE,
    STORED_RECORD,
    TABLES,
)
from covermill.session import build_session
from covermill.sinks.catalog import register_tables
from covermill.sinks.database import Database
from covermill.sinks.files import replace_folder
from covermill.sources.lines import stream_lines
from covermill.sources.tables import read_folder, stream_files
from covermill.streaming import chat_batches, chat_lines, chat_messages
from covermill.streaming.insurance import ExtractLoad, LiveAgeReport
from covermill.streaming.job import StreamJob, run_jobs
from covermill.streaming.line_archive import LineArchive

Handler = Callable[[SparkSession, Namespace], object]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


_LINE_SOURCE_HELP = (
    "text files (a file, folder or pattern) or a .parquet archive of lines"
)
_KEY_VALUE_ARG_SPEC = {
    "type": _parse_assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

_OPTIONS: dict[str, dict[str, Any]] = {
    "--extract1": {"help": f"the first feed's extracts: {_LINE_SOURCE_HELP}"},
    "--extract2": {"help": f"the second feed's extracts: {_LINE_SOURCE_HELP}"},
    "--mixed": {
        "required": True,
        "help": f"the mixed customer and state files: {_LINE_SOURCE_HELP}",
    },
    "--chats": {
        "required": True,
        "help": f"where chat files arrive: {_LINE_SOURCE_HELP}",
    },
    "--inbox": {
        "required": True,
        "help": "where text files arrive: a folder or a pattern",
    },
    "--line-table": {
        "required": True,
        "choices": [name for name, schema in TABLES.items() if schema == LINES],
    },
    "--messages": {
        "required": True,
        "help": "the folder in which Parquet files of chat messages arrive",
    },
    "--stop-words": {
        "required": True,
        "help": "the stop list: text with one word per line, or a .parquet table",
    },
    "--history": {
        "required": True,
        "help": "the Parquet folder of stored insurance records",
    },
    "--policyholders": {
        "required": True,
        "help": "the stored customer list, as Parquet",
    },
    "--states": {"required": True, "help": "the stored state list, as Parquet"},
    "--tables": {
        "required": True,
        "help": "the folder that holds each stored table as NAME.parquet",
    },
    "--output": {"required": True, "help": "the folder that the job writes to"},
    "--published": {
        "required": True,
        "action": "append",
        "help": "the output folder of an earlier run; repeatable",
    },
    "--save": {"help": "write the result to this Parquet folder instead of showing it"},
    "--curated-table": {
        "default": "curated_records",
        "help": "the catalog table for the published rows",
    },
    "--token-table": {
        "default": "chat_tokens",
        "help": "the catalog table for the newest batch's tokens",
    },
    "--report-table": {
        "default": "age_report",
        "help": "the database table for the report",
    },
    "--jdbc-url": {"help": "the database to publish the report to"},
    "--jdbc-options": {
        "type": Path,
        "help": "a JSON file with user, password and other JDBC options",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC, ISO format (default: now)",
    },
    "--date": {
        "type": date.fromisoformat,
        "action": "append",
        "default": [],
        "help": "a business date; repeatable",
    },
    "--cut-off": {
        "required": True,
        "type": date.fromisoformat,
        "help": "customers last reported before this date go",
    },
    "--speaker": {
        "help": "use only chat lines of this type: c for customers, a for agents"
    },
    "--every": {
        "type": int,
        "default": chat_batches.BATCH_SECONDS,
        "help": "seconds between looks for new files",
    },
    "--once": {
        "action": "store_true",
        "help": "read the files that are waiting, then stop",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a line that does not convert, instead of setting it aside",
    },
    "--drop-duplicates": {
        "action": "store_true",
        "help": "write each different record once",
    },
    "--feed-dates": {
        "action": "store_true",
        "help": "read dates in each feed's own format, not only year first",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write the delimited text as one file",
    },
    "--uncompressed": {
        "action": "store_true",
        "help": "do not compress the Parquet files",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows of a result to show"},
    "--conf": {**_KEY_VALUE_ARG_SPEC, "help": "a Spark setting; repeatable"},
    "--set": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "a parameter of the query, such as output=FOLDER; repeatable",
    },
    "statement": {
        "metavar": "SQL",
        "help": "a statement in Spark SQL; it may call clean_name(text)",
    },
    "name": {
        "metavar": "NAME",
        "choices": sorted(named_queries()),
        "help": "the query; see the list command",
    },
}

_FEED_OPTIONS = ("--extract1", "--extract2")
_DATABASE_OPTIONS = ("--jdbc-url", "--jdbc-options", "--report-table")
_STREAMING_OPTIONS = ("--output", "--every", "--once")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _get_feed_locations(args: Namespace) -> FeedLocations:
    return {
        feed: location
        for feed, location in ((1, args.extract1), (2, args.extract2))
        if location
    }


def _read_accepted_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return select_accepted_records(
        validate_feeds(read_feeds(spark, _get_feed_locations(args))),
        "arrived_at",
        "feed",
        "file_name",
        "line_id",
    )


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or utc_now()


def _get_database(args: Namespace) -> Database | None:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return (
        Database(args.jdbc_url, {key: str(value) for key, value in options.items()})
        if args.jdbc_url
        else None
    )


def _save_if_requested(result: DataFrame, args: Namespace) -> object:
    return f"{replace_folder(result, args.save)} rows saved" if args.save else result


def _run_streaming_jobs(
    args: Namespace, *runs: tuple[StreamJob, DataFrame]
) -> DataFrame:
    run_jobs(runs, None if args.once else args.every)
    first_job, _ = runs[0]
    return first_job.result()


@_command(
    "clean", *_FEED_OPTIONS, "--output", "--date", "--drop-duplicates", "--strict"
)
def _clean(spark: SparkSession, args: Namespace) -> object:
    """Validate the extracts, quarantine invalid lines, then merge the valid records and split them by date."""
    return clean_and_merge(
        spark,
        _get_feed_locations(args),
        args.output,
        args.date,
        args.drop_duplicates,
        args.strict,
    )


@_command("recover", "--output")
def _recover(spark: SparkSession, args: Namespace) -> object:
    """Reprocess the lines quarantined by the clean command and write the results to the "retried" subdirectory."""
    return replay_quarantine(
        read_quarantine(spark, f"{args.output}/quarantine"), f"{args.output}/retried"
    )


@_command(
    "publish",
    *_FEED_OPTIONS,
    "--output",
    "--curated-table",
    "--run-time",
    "--single-file",
    "--feed-dates",
)
def _publish(spark: SparkSession, args: Namespace) -> object:
    """Publish the complete extract rows as a catalog table, JSON Lines and delimited text."""
    return curate_and_publish(
        spark,
        _get_feed_locations(args),
        args.output,
        args.curated_table,
        _get_run_time(args),
        args.single_file,
        args.feed_dates,
    )


@_command(
    "enrich",
    *_FEED_OPTIONS,
    "--mixed",
    "--output",
    "--run-time",
    "--uncompressed",
    "--feed-dates",
)
def _enrich(spark: SparkSession, args: Namespace) -> object:
    """Join the extract rows to states and customers and write the result as Parquet."""
    row_count = enrich_and_store(
        spark,
        _get_feed_locations(args),
        args.mixed,
        args.output,
        _get_run_time(args),
        not args.uncompressed,
        args.feed_dates,
    )
    return f"{row_count} enriched rows"


@_command("report", *_FEED_OPTIONS, "--mixed", *_DATABASE_OPTIONS)
def _report(spark: SparkSession, args: Namespace) -> object:
    """Report average age and row count by state, protocol and profession, optionally writing to a database."""
    report = build_report_from_files(spark, _get_feed_locations(args), args.mixed)
    if database := _get_database(args):
        database.replace_table(report, args.report_table)
    return report.orderBy("protocal", "seq_num")


@_command(
    "nightly",
    *_FEED_OPTIONS,
    *(
        "--mixed",
        "--chats",
        "--stop-words",
        "--output",
        "--run-time",
        "--date",
        "--curated-table",
        "--token-table",
    ),
    *_DATABASE_OPTIONS,
)
def _nightly(spark: SparkSession, args: Namespace) -> object:
    """Run clean, publish, enrich and report, and process pending chats. Pass the same --run-time to resume."""
    run_config = NightlyRun(
        extracts=_get_feed_locations(args),
        mixed_files=args.mixed,
        chats=args.chats,
        stop_words=args.stop_words,
        output=args.output,
        run_time=_get_run_time(args),
        slice_dates=args.date,
        curated_table=args.curated_table,
        token_table=args.token_table,
        report_table=args.report_table,
        database=_get_database(args),
    )
    return run_nightly(spark, run_config).orderBy("stage", "output")


@_command("publish-deliveries", *_FEED_OPTIONS, "--mixed", "--output", "--feed-dates")
def _publish_deliveries(spark: SparkSession, args: Namespace) -> object:
    """Publish all extract rows, customers and states to the records, customers and states tables."""
    return publish_deliveries(
        spark, _get_feed_locations(args), args.mixed, args.output, args.feed_dates
    )


@_command("tables", "--published")
def _tables(spark: SparkSession, args: Namespace) -> object:
    """List previously published tables and their columns."""
    table_names = sorted(register_tables(spark, *args.published))
    return "\n".join(
        f"{name}: {', '.join(spark.table(name).columns)}" for name in table_names
    )


@_command("sql", "statement", "--published", "--save")
def _sql(spark: SparkSession, args: Namespace) -> object:
    """Run a SQL statement against previously published tables."""
    return _save_if_requested(run_sql(spark, args.published, args.statement), args)


@_command(
    "purge-customers", "--history", "--policyholders", "--output", "--cut-off", "--save"
)
def _purge_customers(spark: SparkSession, args: Namespace) -> object:
    """Delete lapsed customers from the retained history and customer tables, initialized from the stored tables."""
    source_dfs = read_history(spark, args.history), read_folder(
        spark, args.policyholders, CUSTOMER
    )
    return _save_if_requested(
        purge_lapsed_customers(*source_dfs, args.output, args.cut_off), args
    )


@_command("append-records", *_FEED_OPTIONS, "--history", "--run-time")
def _append_records(spark: SparkSession, args: Namespace) -> object:
    """Append incoming records that are not already in the history table."""
    return f"{append_new(_read_accepted_records(spark, args), args.history, _get_run_time(args)).count()} records appended"


@_command("divide-history", "--history", "--output")
def _partition_history(spark: SparkSession, args: Namespace) -> object:
    """Copy the history into one subfolder per business date, as reload-dates needs it."""
    store_by_date(read_history(spark, args.history), args.output)
    return f"{read_history(spark, args.output).count()} records stored by date"


@_command("reload-dates", *_FEED_OPTIONS, "--history", "--date", "--run-time")
def _reload_dates(spark: SparkSession, args: Namespace) -> object:
    """Overwrite the selected business date partitions of the history table with incoming records."""
    history = reload_dates(
        _read_accepted_records(spark, args),
        args.history,
        args.date,
        _get_run_time(args),
    )
    return compute_daily_volume(history, args.date).filter("reloaded")


@_command("merge-covers", *_FEED_OPTIONS, "--history", "--output")
def _merge_covers(spark: SparkSession, args: Namespace) -> object:
    """Upsert incoming records into the current covers table, initialized from the history table."""
    covers = upsert_covers(
        read_history(spark, args.history),
        _read_accepted_records(spark, args),
        args.output,
    )
    return covers.groupBy("outcome").count()


@_command("merge-customers", "--mixed", "--policyholders", "--output")
def _merge_customers(spark: SparkSession, args: Namespace) -> object:
    """Upsert incoming customers into the customer table, initialized from the stored customer list."""
    incoming_customers = select_customers(read_mixed_files(spark, args.mixed))
    customers = upsert_customers(
        read_folder(spark, args.policyholders, CUSTOMER),
        incoming_customers,
        args.output,
    )
    return customers.groupBy("outcome").count()


@_command("archive-lines", "--inbox", "--tables", "--line-table", "--every", "--once")
def _archive_lines(spark: SparkSession, args: Namespace) -> object:
    """Append incoming text files to one of the line tables used by the named queries."""
    return _run_streaming_jobs(
        args,
        (
            LineArchive.into(spark, args.tables, args.line_table),
            stream_lines(spark, args.inbox),
        ),
    )


@_command("watch-extracts", *_FEED_OPTIONS, *_STREAMING_OPTIONS)
def _watch_extracts(spark: SparkSession, args: Namespace) -> object:
    """Ingest extract files into a single typed table as they arrive."""
    feed_locations = _get_feed_locations(args).items()
    runs = [
        (ExtractLoad.into(spark, args.output, feed), stream_lines(spark, location))
        for feed, location in feed_locations
    ]
    return _run_streaming_jobs(args, *runs)


@_command("watch-ages", "--history", "--states", "--policyholders", *_STREAMING_OPTIONS)
def _watch_ages(spark: SparkSession, args: Namespace) -> object:
    """Update the age report as records are appended to the history table."""
    lookup_dfs = read_folder(spark, args.states, STATE), read_folder(
        spark, args.policyholders, CUSTOMER
    )
    return _run_streaming_jobs(
        args,
        (
            LiveAgeReport(spark, args.output, *lookup_dfs),
            stream_files(spark, args.history, STORED_RECORD),
        ),
    )


@_command(
    "watch-chats",
    "--chats",
    "--stop-words",
    "--token-table",
    "--speaker",
    *_STREAMING_OPTIONS,
)
def _watch_chats(spark: SparkSession, args: Namespace) -> object:
    """Publish the tokens and repeated keywords from the latest batch of chat files."""
    job = chat_batches.LatestBatchKeywords(
        spark, args.output, args.stop_words, args.token_table, args.speaker
    )
    return _run_streaming_jobs(args, (job, stream_lines(spark, args.chats)))


@_command("archive-chats", "--chats", "--stop-words", "--speaker", *_STREAMING_OPTIONS)
def _archive_chats(spark: SparkSession, args: Namespace) -> object:
    """Write per-batch keywords, keyword totals, tokens, parsed lines and an audit log for all chat files."""
    jobs = [
        chat_batches.KeywordsPerBatch(
            spark, f"{args.output}/per_batch", args.stop_words, args.speaker
        ),
        chat_lines.KeywordTotals(spark, f"{args.output}/totals", args.stop_words),
        chat_lines.ChatTokens(spark, f"{args.output}/tokens", args.stop_words),
        chat_lines.ChatIntake(spark, f"{args.output}/intake"),
        chat_batches.BatchAudit(spark, f"{args.output}/audit", args.stop_words),
    ]
    return _run_streaming_jobs(
        args, *((job, stream_lines(spark, args.chats)) for job in jobs)
    )


@_command("watch-messages", "--messages", "--stop-words", *_STREAMING_OPTIONS)
def _watch_messages(spark: SparkSession, args: Namespace) -> object:
    """Write sessions, reply wait times, hourly keywords and deduplicated messages from a chat message stream."""
    jobs = [
        chat_messages.ChatSessions(spark, f"{args.output}/sessions"),
        chat_messages.ReplyWaits(spark, f"{args.output}/waits"),
        chat_messages.SlidingKeywords(
            spark, f"{args.output}/keywords", args.stop_words
        ),
        chat_messages.UniqueMessages(spark, f"{args.output}/unique"),
    ]
    return _run_streaming_jobs(
        args, *((job, stream_files(spark, args.messages, CHAT_MESSAGE)) for job in jobs)
    )


@_command("query", "name", "--tables", "--set", "--save")
def _query(spark: SparkSession, args: Namespace) -> object:
    """Run a named query on the stored tables."""
    return _save_if_requested(
        named_queries()[args.name](spark, args.tables, **args.parameters), args
    )


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(prog="covermill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*options, "--rows", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])

    args = parser.parse_args(argv)
    if hasattr(args, "extract1") and not _get_feed_locations(args):
        parser.error("give --extract1, --extract2 or both")
    if args.command == "reload-dates" and not args.date:
        parser.error("give at least one --date")
    if args.command == "query":
        try:
            args.parameters = parse_parameters(
                named_queries()[args.name], dict(args.set)
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the command-line arguments) and print its result."""
    args = _parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("covermill").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        result = handler(
            build_session(f"covermill {args.command}", settings=dict(args.conf)), args
        )
    except (FileExistsError, FileNotFoundError, UnloadableFileError) as error:
        raise SystemExit(f"covermill {args.command}: {error}") from error
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=80)
    else:
        print(
            result
            if isinstance(result, str)
            else pformat(result, width=120, sort_dicts=False)
        )
