"""Handlers for the CLI subcommands."""

import inspect
import logging
from argparse import Namespace
from collections.abc import Mapping
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsift import schema
from cardsift.cleaning.repairs import from_unix_seconds
from cardsift.cleaning.screening import count_rule_violations
from cardsift.errors import RejectedRowsError, UsageError
from cardsift.functions.clock import Period
from cardsift.models import scoring
from cardsift.models.features import build_export_cases
from cardsift.plans import (
    export_loads,
    fact_loads,
    history,
    publishing,
    retention,
    scheduled,
    statistics,
    upkeep,
)
from cardsift.plans.database_load import load_database
from cardsift.plans.file_loads import load_delivered_files
from cardsift.plans.run_report import RunReport, job_history
from cardsift.plans.sql_script import run_script
from cardsift.registry import FACT_REPORTS, named_queries
from cardsift.reports import periods
from cardsift.reports.search import SearchCriteria, search
from cardsift.sinks.database import Database
from cardsift.sinks.fact_table import DELIVERY_LINEAGE, FactTable
from cardsift.sinks.warehouse import Warehouse
from cardsift.sources.csv_export import read_csv_export
from cardsift.sources.delivered_files import read_delivered_files
from cardsift.sources.messages import stream_topic
from cardsift.streaming import alerts, ingest, monitors
from cardsift.streaming.runner import await_all

log = logging.getLogger(__name__)

_FEED_JOBS = (
    "append",
    "merge",
    "enrich",
    "quality",
    "alerts",
    "spikes",
    "repeats",
    "score",
)
STREAM_SCHEMAS = {
    **dict.fromkeys(_FEED_JOBS, schema.FEED_SCHEMA),
    "messages": schema.MESSAGE_SCHEMA,
    "daily-totals": schema.FACT_SCHEMA,
}


class Commands:
    """One method per subcommand. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args
        self.period = Period(*args.period)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by ``--warehouse`` and ``--database``."""
        if not self.args.warehouse:
            raise UsageError("This command needs --warehouse")
        return Warehouse.open(self.spark, self.args.database, self.args.warehouse)

    def load_transactions(self) -> RunReport:
        """Overwrite a table with all columns of a transaction export, optionally enriched with identity data."""
        args = self.args
        target = self.warehouse.table(args.table)
        export = self._source(args.source)
        if args.identity:
            return export_loads.load_enriched(
                export, target, self._source(args.identity), args.multiline
            )
        return export_loads.load_transactions(export, target, args.multiline)

    def load_identity(self) -> RunReport:
        """Overwrite a table with an identity export, deduplicated by transaction ID."""
        args = self.args
        return export_loads.load_identity(
            self._source(args.source), self.warehouse.table(args.table), args.multiline
        )

    def load_files(self) -> RunReport:
        """Append the valid CSV files under a folder that have not been loaded yet."""
        target = self.warehouse.table(self.args.table)
        run_log = self.warehouse.table(f"{self.args.table}_runs")
        files, lines = read_delivered_files(self.spark, self.args.source)
        return load_delivered_files(files, lines, target, run_log)

    def load_export(self) -> RunReport:
        """Overwrite the fact table, or one monthly partition, with an export."""
        args = self.args
        export_df = self._rows(self.args.source)
        if args.month:
            return fact_loads.reload_month(
                export_df, self._facts(), args.month, args.strict
            )
        return fact_loads.load_export(
            export_df, self._facts(), args.source, args.strict
        )

    def load_sources(self) -> RunReport:
        """Overwrite the fact table with the combined rows of an export, a card feed and payment messages."""
        export_df, feed_df, messages_df = map(
            self._rows, (self.args.source, self.args.feed, self.args.messages)
        )
        return fact_loads.load_sources(
            export_df, feed_df, messages_df, self._facts(fact_loads.SOURCE_LINEAGE)
        )

    def check(self) -> None:
        """Validate a source against the fact table's rules, failing with per-rule counts if any are violated."""
        violations_df = count_rule_violations(self._rows(self.args.source), self.period)
        if failed_rules := {
            rule.rule_name: rule.violations
            for rule in violations_df.collect()
            if not rule.passed
        }:
            raise RejectedRowsError(f"The source breaks these rules: {failed_rules}")

    def append(self) -> RunReport:
        """Append the records with new keys from a feed batch to the fact table."""
        return fact_loads.append_delivery(
            self._rows(self.args.source),
            self._facts(),
            self.args.source,
            self.args.mode,
        )

    def nightly(self) -> RunReport:
        """Merge a feed batch into the fact table and refresh the monthly statistics."""
        return scheduled.nightly_load(
            self._rows(self.args.source), self._facts(), self.args.source
        )

    def catch_up(self) -> RunReport:
        """Backfill the days of a feed that are not marked complete in the run log."""
        return scheduled.catch_up(
            self._rows(self.args.source), self._facts(), self.args.first, self.args.last
        )

    def readmit(self) -> RunReport:
        """Revalidate a batch's quarantined records, e.g. after widening --period, and merge those that pass."""
        repair = (
            partial(from_unix_seconds, period=self.period)
            if self.args.unix_seconds
            else None
        )
        return upkeep.readmit(self._facts(), self.args.load_id, repair)

    def refresh_stats(self) -> DataFrame:
        """Recompute the stored monthly statistics. Required after any load except the nightly one."""
        fact_table, month = self._facts(), self.args.month
        statistics.refresh_statistics(
            fact_table, (Period.month_of(month) if month else self.period).months()
        )
        return statistics.statistics_table(fact_table).read().orderBy(schema.MONTH)

    def compact(self) -> RunReport:
        """Compact the fact table's monthly partitions that have patches or many small files."""
        return upkeep.compact(self._facts())

    def clear_up(self) -> RunReport:
        """Expire superseded table versions past the retention period and list unreferenced folders."""
        args = self.args
        return retention.clear_up(
            self.warehouse.table(args.table or args.fact_table),
            args.keep_days,
            args.as_of,
        )

    def extend_audit(self) -> RunReport:
        """Add a feed batch to the audit trail; run before merging it. A new trail is seeded from the fact table."""
        audit_trail = history.history_table(self.warehouse, period=self.period)
        fact_table = self._facts()
        if fact_table.table.exists() and not audit_trail.table.exists():
            history.initialize_history(fact_table.read(), audit_trail)
        return history.extend_history(
            self._rows(self.args.source), audit_trail, self.args.source
        )

    def audit(self) -> DataFrame:
        """Show all transaction versions, or a point-in-time snapshot."""
        audit_trail = history.history_table(self.warehouse, period=self.period)
        return (
            history.known_at(audit_trail, self.args.known_at)
            if self.args.known_at
            else history.versions(audit_trail)
        )

    def search(self) -> DataFrame:
        """Find stored transactions by fraud flag, time, amount and card network."""
        args = self.args
        period = Period(*args.between) if args.between else None
        return search(
            self._facts().read(),
            SearchCriteria(args.flag, period, args.above, args.network),
        )

    def load_database(self) -> RunReport:
        """Load an export into a JDBC database, authenticating with CARDSIFT_JDBC_USER and CARDSIFT_JDBC_PASSWORD."""
        args = self.args
        database = Database.at(args.url, max_connections=args.connections)
        return load_database(
            self.spark,
            self._source(args.source),
            database,
            args.table,
            args.mode,
            args.multiline,
        )

    def publish_views(self) -> None:
        """Create or replace the three fraud views and the two table functions over the fact table."""
        publishing.publish_functions(self._facts())
        log.info("Published %s", ", ".join(publishing.publish_views(self._facts())))

    def queue_for_review(self) -> RunReport:
        """Add fraudulent transactions above a threshold to the review queue."""
        queue = self.warehouse.table("review_queue")
        return publishing.queue_for_review(
            self._facts().read(), queue, self.args.threshold
        )

    def month_stats(self) -> DataFrame:
        """Show the volume and fraud rate for the month containing a date."""
        return periods.month_stats(self._facts().read(), self.args.day)

    def live_summary(self) -> DataFrame:
        """Show the monthly fraud summary from the aggregates maintained by the daily-totals stream."""
        return periods.summary_from_daily_totals(
            self.warehouse.table("daily_fraud_totals").read()
        )

    def report(self) -> DataFrame:
        """Run a report over the fact table."""
        report_fn = FACT_REPORTS[self.args.name]
        facts_df = self._facts().read()
        limit = self.args.limit
        if limit is None:
            return report_fn(facts_df)
        if "limit" in inspect.signature(report_fn).parameters:
            return report_fn(facts_df, limit=limit)
        return report_fn(facts_df).limit(limit)

    def run_sql(self) -> DataFrame:
        """Run a SQL script against the warehouse."""
        return run_script(Path(self.args.script).read_text(), self.warehouse).orderBy(
            "statement_no"
        )

    def history(self) -> DataFrame:
        """Show the reports of previous job runs, newest first."""
        return job_history(self.warehouse).read().orderBy("logged_at", ascending=False)

    def train(self) -> None:
        """Train and save a fraud model on data before a cutoff, from the fact table or a Parquet export."""
        args = self.args
        if args.export:
            scoring.train_and_score(
                self._cases(),
                args.cutoff,
                args.model,
                self.warehouse.table("fraud_scores"),
            )
        else:
            scoring.train_on_facts(self._facts().read(), args.cutoff, args.model)

    def score(self) -> None:
        """Score a Parquet export with a saved model and overwrite a table with the results."""
        scoring.score_cases(
            self._cases(), self.args.model, self.warehouse.table(self.args.table)
        )

    def stream(self) -> None:
        """Run a streaming job over the Parquet files that land in a folder, or over the messages of a Kafka topic."""
        job = self.args.job
        interval = self.args.every
        get_table = self.warehouse.table
        if not self.args.brokers:
            stream_df = self.spark.readStream.schema(STREAM_SCHEMAS[job]).parquet(
                self.args.source
            )
        elif job == "messages":
            stream_df = stream_topic(self.spark, self.args.brokers, self.args.source)
        else:
            raise UsageError("Only the job messages reads a topic")
        match job:
            case "append":
                query = ingest.append_feed(stream_df, self._facts(), interval)
            case "merge":
                query = ingest.merge_feed(stream_df, self._facts(), interval)
            case "messages":
                payments = get_table("instant_payments", schema.MONTH)
                query = ingest.ingest_messages(
                    stream_df,
                    payments,
                    get_table("dead_letters"),
                    interval,
                    self.period,
                )
            case "enrich":
                query = ingest.enrich_feed(
                    stream_df,
                    get_table("identities"),
                    get_table("enriched_feed", "batch_no"),
                    interval,
                )
            case "daily-totals":
                query = monitors.maintain_daily_totals(
                    stream_df, get_table("daily_fraud_totals"), interval
                )
            case "quality":
                query = monitors.monitor_quality(
                    stream_df, get_table("hourly_quality"), interval
                )
            case "alerts":
                query = alerts.alert_high_risk(
                    stream_df, get_table("high_risk_alerts"), interval
                )
            case "spikes":
                last_payments = get_table("last_payments", "batch_no")
                query = alerts.signal_card_spikes(
                    stream_df, get_table("card_spikes"), last_payments, interval
                )
            case "repeats":
                query = alerts.find_repeated_amounts(
                    stream_df, get_table("repeated_amounts", "window_date"), interval
                )
            case "score" if self.args.model:
                query = alerts.score_feed(
                    stream_df, self.args.model, get_table("live_scores"), interval
                )
            case _:
                raise UsageError(f"The job {job} needs --model")
        await_all(query)

    def query(self) -> DataFrame:
        """Run a named query over a data folder."""
        return named_queries()[self.args.name](self.spark, self.args.data_dir)

    def _facts(self, lineage: Mapping[str, str] = DELIVERY_LINEAGE) -> FactTable:
        return FactTable(
            self.warehouse,
            self.args.fact_table,
            self.period,
            lineage,
            self.args.buckets,
        )

    def _cases(self) -> DataFrame:
        identity_df = (
            self._rows(self.args.identity, schema.IDENTITY_TYPES)
            if self.args.identity
            else None
        )
        return build_export_cases(
            self.spark.read.parquet(self.args.export), identity_df, self.period
        )

    def _source(self, path: str) -> export_loads.Source:
        return (
            self.spark.read.parquet(path)
            if path.rstrip("/").endswith(".parquet")
            else path
        )

    def _rows(
        self, path: str, column_types: Mapping[str, str] = schema.DELIVERY_TYPES
    ) -> DataFrame:
        source = self._source(path)
        return (
            read_csv_export(self.spark, source, column_types, self.args.multiline)
            if isinstance(source, str)
            else source
        )
