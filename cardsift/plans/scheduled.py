"""Scheduled jobs: the nightly merge and statistics refresh, and the backfill of daily loads."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.cleaning.screening import (
    ValidationSummary,
    filter_valid_rows,
    validate_feed,
)
from cardsift.functions.clock import (
    HOUR,
    Period,
    as_utc,
    next_month,
    utc_date,
    utc_month,
)
from cardsift.plans.fact_loads import merge_delivery, stage_records
from cardsift.plans.run_report import RunReport, reporting
from cardsift.plans.statistics import refresh_statistics
from cardsift.schema import KEY
from cardsift.session import create_literal_df, scratch
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.quarantine import quarantine, quarantine_delivery
from cardsift.sinks.warehouse import Table

_LOG_COLUMNS = (
    "run_date date, rows_extracted bigint, rows_rejected bigint, months array<date>, "
    "keys_inserted bigint, keys_matched bigint, table_rows bigint, status string"
)


@dataclass
class DailyRun:
    """Load metrics for one arrival date. Mirrors a run log row without the status column."""

    run_date: date
    rows_extracted: int
    rows_rejected: int
    months: list[date]
    keys_inserted: int = 0
    keys_matched: int = 0
    table_rows: int = 0


def nightly_load(
    delivery: DataFrame, facts: FactTable, load_id: str = "delivery"
) -> RunReport:
    """Merge a delivery and, on success, refresh the statistics for the affected months."""
    with reporting("nightly_load", load_id) as report:
        merge_report = merge_delivery(delivery, facts, load_id)
        report.rows_extracted, report.rows_rejected = (
            merge_report.rows_extracted,
            merge_report.rows_rejected,
        )
        report.rows_loaded, report.details = (
            merge_report.rows_loaded,
            merge_report.details,
        )
        refresh_statistics(facts, merge_report.details["months"])
    return report


def finished_daily_runs(facts: FactTable) -> DataFrame:
    """Return the :func:`catch_up` run log, with one row per successfully loaded day."""
    return (
        _run_log(facts)
        .read()
        .filter(F.col("status") == "finished")
        .drop("status", "months")
    )


def catch_up(
    feed: DataFrame,
    facts: FactTable,
    first: date | None = None,
    last: date | None = None,
    days_per_merge: int = 15,
) -> RunReport:
    """Backfill, in order, every arrival date from ``first`` to ``last`` that is not yet in the run log.

    A merge rewrites entire monthly partitions, so up to ``days_per_merge`` days are batched together. The table and log
    are the same as if each day had been merged separately. Daily counts are logged as ``started`` before the merge and
    as ``finished`` after it. Unfinished days are merged again, which is idempotent, and keep their logged counts, which
    can no longer be recomputed. Records with a null ``received_at`` have no arrival date and are quarantined.

    The feed is read and validated once, and only the records needed by this run are staged.
    """
    date_range = f"{first or 'first day'} to {last or 'last day'}"
    with reporting("catch_up", date_range) as report, scratch(facts.table.spark):
        facts.table.check_usable()
        df = validate_feed(feed, facts.period).withColumn(
            "run_date", utc_date(F.col("received_at"))
        )
        facts.create()
        started_dates, runs = _read_log(facts)
        is_pending = _is_pending(started_dates, first, last)
        is_undated = F.col("received_at").isNull()
        is_unfinished = _arrived_on(runs) if runs else F.lit(False)
        df = stage_records(df.filter(is_pending | is_undated | is_unfinished))

        undated_df = df.filter(is_undated)
        if not undated_df.isEmpty():
            report.details["rows_undated"] = quarantine_delivery(
                facts, undated_df, "delivery", "undated"
            ).rows_rejected
        if runs:
            _merge_days(df, facts, runs)

        pending_runs = _build_daily_runs(df.filter(is_pending))
        for start in range(0, len(pending_runs), days_per_merge):
            batch = pending_runs[start : start + days_per_merge]
            _count_keys(df, facts, batch)
            _append_run_log(facts, batch, "started")
            _merge_days(df, facts, batch)
            runs += batch

        summary = _build_intake(runs)
        report.rows_extracted, report.rows_rejected = (
            summary.rows_extracted,
            summary.rows_rejected,
        )
        report.details["months"] = summary.months
        report.rows_loaded = sum(run.keys_inserted + run.keys_matched for run in runs)
        report.details["days"] = [run.run_date for run in runs]
    return report


def _run_log(facts: FactTable) -> Table:
    table = facts.warehouse.table(f"{facts.name}_daily_runs")
    table.create(_LOG_COLUMNS)
    return table


def _read_log(facts: FactTable) -> tuple[list[date], list[DailyRun]]:
    """Return all started dates and the unfinished runs. The log has two rows per day, so it is safe to collect."""
    entries = _run_log(facts).read().orderBy("run_date").collect()
    finished_dates = {entry.run_date for entry in entries if entry.status == "finished"}
    unfinished_runs = [
        DailyRun(*entry[:-1])
        for entry in entries
        if entry.run_date not in finished_dates
    ]
    return [
        entry.run_date for entry in entries if entry.status == "started"
    ], unfinished_runs


def _append_run_log(facts: FactTable, runs: Sequence[DailyRun], status: str) -> None:
    entries = [{**asdict(run), "status": status} for run in runs]
    _run_log(facts).append(create_literal_df(facts.table.spark, entries, _LOG_COLUMNS))


def _build_daily_runs(df: DataFrame) -> list[DailyRun]:
    """Build one run per arrival date, in order, with its row counts and the months of its valid records."""
    daily_df = df.groupBy("run_date").agg(
        F.count("*").alias("rows_extracted"),
        F.count("reason").alias("rows_rejected"),
        F.collect_set(
            F.when(F.col("reason").isNull(), utc_month(F.col("transactiondt")))
        ).alias("months"),
    )
    return [DailyRun(**row.asDict()) for row in sorted(daily_df.collect())]


def _is_pending(
    started_dates: Sequence[date], first: date | None, last: date | None
) -> Column:
    received_at = F.col("received_at")
    is_pending = received_at.isNotNull() & ~F.col("run_date").isin(started_dates)
    if first:
        is_pending &= received_at >= as_utc(first)
    if last:
        is_pending &= received_at < as_utc(last + timedelta(days=1))
    return is_pending


def _arrived_on(runs: Sequence[DailyRun]) -> Column:
    run_dates = [run.run_date for run in runs]
    arrival_period = Period(min(run_dates), max(run_dates) + timedelta(days=1))
    return arrival_period.holds(F.col("received_at")) & F.col("run_date").isin(
        run_dates
    )


def _build_intake(runs: Sequence[DailyRun]) -> ValidationSummary:
    """Build a validation summary for the runs. The log only tracks months, so all their hours count as affected."""
    months = sorted({month for run in runs for month in run.months})
    bounds = (
        [int(as_utc(bound).timestamp()) // HOUR for bound in (month, next_month(month))]
        for month in months
    )
    hours = [hour for start, end in bounds for hour in range(start, end)]
    return ValidationSummary(
        sum(run.rows_extracted for run in runs),
        sum(run.rows_rejected for run in runs),
        hours,
    )


def _count_keys(df: DataFrame, facts: FactTable, runs: Sequence[DailyRun]) -> None:
    """Set each run's key counts in place. A new key counts as inserted on its first day and matched on later days."""
    valid_df = filter_valid_rows(df.filter(_arrived_on(runs)))
    existing_df = facts.rows_near(valid_df, _build_intake(runs)).select(
        *KEY, F.lit(True).alias("stored")
    )
    is_insert = F.col("stored").isNull() & (
        F.col("run_date") == F.array_min("run_dates")
    )
    counts_df = (
        valid_df.groupBy(*KEY)
        .agg(F.collect_set("run_date").alias("run_dates"))
        .join(existing_df, list(KEY), "left")
        .withColumn("run_date", F.explode("run_dates"))
        .groupBy("run_date")
        .agg(F.count_if(is_insert), F.count_if(~is_insert))
    )
    counts_by_date = {
        run_date: key_counts for run_date, *key_counts in counts_df.collect()
    }
    table_rows = facts.read().count()
    for run in runs:
        run.keys_inserted, run.keys_matched = counts_by_date.get(run.run_date, (0, 0))
        table_rows += run.keys_inserted
        run.table_rows = table_rows


def _merge_days(df: DataFrame, facts: FactTable, runs: Sequence[DailyRun]) -> None:
    df = df.filter(_arrived_on(runs))
    summary = quarantine(
        facts, df, "delivery", F.concat(F.lit("day-"), F.col("run_date").cast("string"))
    )
    facts.merge(filter_valid_rows(df).drop("run_date"), summary)
    _append_run_log(facts, runs, "finished")
