"""Batch job entry points. Each reads from a data directory, writes to a new warehouse and returns the result."""

from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.cleaning.repairs import from_unix_seconds
from cardsift.functions.clock import Period
from cardsift.functions.measures import total_amount
from cardsift.plans import fact_loads, history, publishing, retention, scheduled, upkeep
from cardsift.plans.file_loads import load_delivered_files
from cardsift.plans.sql_script import run_script
from cardsift.plans.statistics import statistics_table
from cardsift.reports import periods, revisions
from cardsift.reports.search import SearchCriteria, search
from cardsift.schema import CORE_COLUMNS, DEVICE_COLUMNS, KEY, MONTH
from cardsift.sinks.database import Database
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.warehouse import Table, Warehouse
from cardsift.sources.tables import (
    EXPORT,
    FACTS,
    FEED,
    FILES,
    IDENTITY,
    LINES,
    MESSAGES,
    read_table,
)

SEARCHES = {
    "fraud_week": SearchCriteria(
        isfraud=1, period=Period(date(2018, 5, 28), date(2018, 6, 4))
    ),
    "one_night": SearchCriteria(
        period=Period(datetime(2018, 6, 15), datetime(2018, 6, 15, 6))
    ),
    "network_fraud": SearchCriteria(
        isfraud=1, above=Decimal("1000.00"), network="velora"
    ),
}


def csv_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files and return the transactions from the valid files."""
    transactions, _ = _load_delivered_files(spark, data_dir)
    return transactions.read()


def etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files and return each file's status, failure reason, row counts and duration."""
    _, run_log = _load_delivered_files(spark, data_dir)
    return run_log.read().drop("logged_at")


def partitioned_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into an empty fact table."""
    facts = FactTable(Warehouse.fresh(spark))
    fact_loads.load_export(read_table(spark, data_dir, EXPORT), facts)
    return facts.read().select(*CORE_COLUMNS, MONTH)


def month_partition_reload(
    spark: SparkSession, data_dir: str, month: date = date(2018, 1, 1)
) -> DataFrame:
    """Overwrite one monthly partition of the fact table from the export."""
    facts = _stored_facts(spark, data_dir)
    fact_loads.reload_month(read_table(spark, data_dir, EXPORT), facts, month)
    return facts.read().select(*CORE_COLUMNS, MONTH)


def fact_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered records whose keys are not yet in the fact table."""
    facts = _stored_facts(spark, data_dir)
    fact_loads.append_delivery(read_table(spark, data_dir, FEED), facts)
    return facts.read().select(
        *CORE_COLUMNS, F.col("record_id").isNotNull().alias("appended")
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into the fact table."""
    facts = _stored_facts(spark, data_dir)
    fact_loads.merge_delivery(read_table(spark, data_dir, FEED), facts)
    return (
        facts.read()
        .select(*CORE_COLUMNS, "change_kind")
        .fillna({"change_kind": "unchanged"})
    )


def multi_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, card feed and payment messages into one fact table."""
    facts = FactTable(Warehouse.fresh(spark), lineage=fact_loads.SOURCE_LINEAGE)
    fact_loads.load_sources(
        *(read_table(spark, data_dir, name) for name in (EXPORT, FEED, MESSAGES)), facts
    )
    return facts.read().select(*CORE_COLUMNS, "source", "n_sources")


def nightly_load_refresh_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return the monthly statistics, flagging the months affected by the delivery."""
    facts = _stored_facts(spark, data_dir)
    report = scheduled.nightly_load(read_table(spark, data_dir, FEED), facts)
    is_refreshed = F.col(MONTH).isin(report.details["months"]).alias("refreshed")
    stats_df = statistics_table(facts).read()
    return stats_df.select(
        MONTH, "total_transactions", "total_fraud", "fraud_rate_pct", is_refreshed
    )


def daily_loads_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day of the feed and return the run log."""
    facts = _stored_facts(spark, data_dir)
    scheduled.catch_up(read_table(spark, data_dir, FEED), facts)
    return scheduled.finished_daily_runs(facts)


def quarantine_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery, then repair and reprocess the records quarantined for having Unix epoch timestamps."""
    facts = _stored_facts(spark, data_dir)
    merge_report = fact_loads.merge_delivery(read_table(spark, data_dir, FEED), facts)
    upkeep.readmit(facts, merge_report.source, from_unix_seconds)
    return facts.read().select(*CORE_COLUMNS)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery, then compact the monthly partitions left with multiple small files."""
    facts = _stored_facts(spark, data_dir)
    fact_loads.append_delivery(read_table(spark, data_dir, FEED), facts)
    upkeep.compact(facts)
    return facts.read().select(*CORE_COLUMNS, MONTH)


def fact_load_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the fact table, then run ``SEARCHES`` against the result."""
    facts = _stored_facts(spark, data_dir)
    fact_loads.merge_delivery(read_table(spark, data_dir, FEED), facts)
    df = facts.read()
    results = (
        search(df, criteria).select(F.lit(name).alias("search_name"), "*")
        for name, criteria in SEARCHES.items()
    )
    return reduce(DataFrame.union, results)


def fact_retention(
    spark: SparkSession,
    data_dir: str,
    keep_days: int = retention.RETENTION_DAYS,
    as_of: date = date(2018, 8, 10),
) -> DataFrame:
    """Run an import, a merge and a January reload, apply retention and return monthly totals per retained version."""
    warehouse = Warehouse.fresh(spark)
    imported, merged, reloaded = (
        FactTable(warehouse, load_date=date(2018, 7, day)) for day in (1, 2, 20)
    )
    imported.replace(read_table(spark, data_dir, FACTS))
    fact_loads.merge_delivery(read_table(spark, data_dir, FEED), merged)
    fact_loads.reload_month(
        read_table(spark, data_dir, EXPORT), reloaded, date(2018, 1, 1)
    )
    retention.clear_up(reloaded.table, keep_days, as_of)

    versions = reloaded.table.versions()
    dfs = (
        reloaded.table.read(version).withColumn("table_version", F.lit(version.number))
        for version in versions
    )
    is_live = (F.col("table_version") == versions[-1].number).alias("is_live")
    grouped = reduce(DataFrame.union, dfs).groupBy("table_version", MONTH, is_live)
    amount_sum = total_amount("transactionamt").alias("amount_sum")
    return grouped.agg(
        F.count("*").alias("n_rows"), F.sum("isfraud").alias("total_fraud"), amount_sum
    )


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history table from the stored transactions, apply the delivery and return all record versions."""
    history_table = history.history_table(Warehouse.fresh(spark))
    history.initialize_history(read_table(spark, data_dir, FACTS), history_table)
    history.extend_history(read_table(spark, data_dir, FEED), history_table)
    return history.versions(history_table)


def fraud_restatement(
    spark: SparkSession, data_dir: str, reported_at: date = date(2018, 6, 15)
) -> DataFrame:
    """Compare monthly fraud metrics as of ``reported_at`` with those after all chargebacks and corrections."""
    return revisions.fraud_restatement(
        transaction_history(spark, data_dir), reported_at
    )


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions partitioned by month and return each partition's size and time range."""
    facts = _stored_facts(spark, data_dir)
    return periods.partition_counts(facts.read(), facts.period)


def export_to_fraud_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, publish the fraud views and return the monthly summary view."""
    facts = FactTable(Warehouse.fresh(spark))
    fact_loads.load_export(read_table(spark, data_dir, EXPORT), facts)
    publishing.publish_views(facts)
    return spark.table(facts.warehouse.qualified("vw_fraud_summary"))


def high_risk_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue fraudulent transactions above the risk threshold for manual review."""
    queue = Warehouse.fresh(spark).table("review_queue")
    publishing.queue_for_review(read_table(spark, data_dir, FACTS), queue)
    return queue.read()


def sql_script_run(
    spark: SparkSession, data_dir: str, script: str | None = None
) -> DataFrame:
    """Run a SQL script (default: the risk digest) against the fact table and its views, and return its log."""
    facts = _stored_facts(spark, data_dir)
    publishing.publish_views(facts)
    log_df = run_script(
        script or files(__package__).joinpath("risk_digest.sql").read_text(),
        facts.warehouse,
    )
    return log_df.select(
        "statement_no", "statement", "status", "n_rows", "error"
    ).orderBy("statement_no")


def _stored_facts(spark: SparkSession, data_dir: str) -> FactTable:
    return fact_loads.import_facts(
        read_table(spark, data_dir, FACTS), Warehouse.fresh(spark)
    )


def _load_delivered_files(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    warehouse = Warehouse.fresh(spark)
    tables = warehouse.table("file_transactions"), warehouse.table("file_runs")
    load_delivered_files(
        read_table(spark, data_dir, FILES), read_table(spark, data_dir, LINES), *tables
    )
    return tables
