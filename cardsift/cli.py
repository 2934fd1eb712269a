"""The command line, for people and schedulers.

A job prints its report as one line of JSON, adds it to the warehouse's history and exits with 0, or 1 if it failed.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from cardsift.commands import STREAM_SCHEMAS, Commands
from cardsift.errors import CardsiftError
from cardsift.functions.clock import STORED_PERIOD
from cardsift.plans.retention import RETENTION_DAYS
from cardsift.plans.run_report import RunReport, record_run, summarize_error
from cardsift.registry import FACT_REPORTS, named_queries
from cardsift.reports.amounts import RISK_THRESHOLD
from cardsift.session import build_session
from cardsift.sinks.database import Database
from cardsift.sinks.warehouse import Mode

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)

    # Tables must outlive the command, so a warehouse needs the metastore and not Spark's in-memory catalog.
    settings = {"spark.sql.catalogImplementation": "hive"} if args.warehouse else {}
    commands = Commands(
        build_session(settings | dict(setting.split("=", 1) for setting in args.conf)),
        args,
    )
    try:
        result = args.method(commands)
        if isinstance(result, DataFrame):
            _write_or_show(result, args.output)
    except Exception as error:
        log.error("%s", error, exc_info=not isinstance(error, CardsiftError))
        failure = RunReport(
            args.method.__name__, args.source, error=summarize_error(error)
        )
        _publish_report(getattr(error, "run_report", failure), commands)
        return 1
    if isinstance(result, RunReport):
        _publish_report(result, commands)
    return 0


def build_parser() -> ArgumentParser:
    """All commands and their arguments."""
    day = date.fromisoformat
    moment = datetime.fromisoformat
    parser = ArgumentParser(
        "cardsift", description="Load card transactions and analyse them for fraud."
    )
    parser.add_argument(
        "--warehouse",
        help="folder of the warehouse, on storage that all executors share",
    )
    parser.add_argument(
        "--database", default="fraud", help="its database in the catalog"
    )
    parser.add_argument(
        "--fact-table", default="fact_transactions", help="the name of its fact table"
    )
    parser.add_argument(
        "--period",
        nargs=2,
        type=day,
        metavar=("START", "END"),
        help="the times that this table takes",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="files per month, by key, if the command creates this table",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(
        period=(STORED_PERIOD.start, STORED_PERIOD.end),
        source="",
        multiline=False,
        output=None,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable, table: str | None = None) -> ArgumentParser:
        added = commands.add_parser(
            method.__name__.replace("_", "-"),
            help=method.__doc__,
            description=method.__doc__,
        )
        added.set_defaults(method=method)
        if table:
            added.add_argument("--table", default=table, help="the table to write")
        return added

    def load(method: Callable, table: str | None = None) -> ArgumentParser:
        added = command(method, table)
        added.add_argument(
            "source", help="a path, which is read as CSV unless it ends in .parquet"
        )
        added.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
        return added

    load(Commands.load_transactions, "transactions").add_argument(
        "--identity", help="the identity export"
    )
    load(Commands.load_identity, "identities")
    command(Commands.load_files, "file_transactions").add_argument(
        "source", help="the folder"
    )
    export = load(Commands.load_export)
    export.add_argument(
        "--month", type=day, help="any day of the only month to replace"
    )
    export.add_argument(
        "--strict", action="store_true", help="fail if any row is rejected"
    )
    combined = load(Commands.load_sources)
    combined.add_argument("feed")
    combined.add_argument("messages")
    load(Commands.append).add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.APPEND
    )
    load(Commands.nightly)
    load(Commands.extend_audit)
    load(Commands.check)
    backlog = load(Commands.catch_up)
    backlog.add_argument("--first", type=day, help="the first day of arrival to load")
    backlog.add_argument("--last", type=day, help="the last one")
    database = load(Commands.load_database, "transactions")
    database.add_argument("url")
    database.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.REPLACE)
    database.add_argument("--connections", type=int, default=Database.max_connections)

    readmit = command(Commands.readmit)
    readmit.add_argument(
        "load_id", help="as listed in the quarantine; for a delivery, its path"
    )
    readmit.add_argument(
        "--unix-seconds",
        action="store_true",
        help="repair times that were sent as Unix seconds",
    )
    command(Commands.refresh_stats).add_argument(
        "--month", type=day, help="any day of the only month to refresh"
    )
    command(Commands.compact)
    clearing = command(Commands.clear_up)
    clearing.add_argument("--table", help="any loaded table; by default the fact table")
    clearing.add_argument(
        "--keep-days",
        type=int,
        default=RETENTION_DAYS,
        help="how long a superseded version stays",
    )
    clearing.add_argument(
        "--as-of",
        type=day,
        help="the day from which those are counted back; by default today",
    )
    command(Commands.history)

    command(Commands.publish_views)
    command(Commands.queue_for_review).add_argument(
        "--threshold", type=Decimal, default=RISK_THRESHOLD
    )
    command(Commands.month_stats).add_argument("day", type=day)
    command(Commands.live_summary)
    command(Commands.run_sql).add_argument("script")
    audit = command(Commands.audit)
    audit.add_argument(
        "--known-at", type=moment, help="a time, UTC unless it names a zone"
    )
    search = command(Commands.search)
    search.add_argument("--flag", type=int, help="1 for fraud, 0 for honest")
    search.add_argument(
        "--between", nargs=2, type=moment, metavar=("START", "END"), help="UTC times"
    )
    search.add_argument("--above", type=Decimal, help="an amount to exceed")
    search.add_argument("--network", help="the card network, exactly as stored")
    report = command(Commands.report)
    report.add_argument("name", choices=sorted(FACT_REPORTS))
    report.add_argument("--limit", type=int, help="compute only the first rows")
    query = command(Commands.query)
    query.add_argument("name", choices=sorted(named_queries()))
    query.add_argument("data_dir")
    for added in (audit, search, report, query):
        added.add_argument(
            "--output",
            help="a new folder for the whole result; without it, the first rows are shown",
        )

    training = command(Commands.train)
    training.add_argument("model", help="a new folder for the model")
    training.add_argument("cutoff", type=day)
    training.add_argument(
        "--export", help="its cases from the cutoff on are scored into fraud_scores"
    )
    scoring = command(Commands.score, "fraud_scores")
    scoring.add_argument("model")
    scoring.add_argument("export")
    for added in (training, scoring):
        added.add_argument("--identity", help="the identity export")
    stream = command(Commands.stream)
    stream.add_argument("source", help="the folder, or the topic")
    stream.add_argument("job", choices=list(STREAM_SCHEMAS))
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--brokers",
        help="read a topic from these Kafka servers; needs Spark's Kafka connector",
    )
    stream.add_argument("--model", help="the saved model that the job 'score' needs")
    return parser


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _publish_report(report: RunReport, commands: Commands) -> None:
    """The history is a by-product, so a failure to write it does not change the job's outcome."""
    print(report.to_json())
    if commands.args.warehouse:
        try:
            record_run(report, commands.warehouse)
        except Exception as error:
            log.warning("The run is missing from the history: %s", error)
