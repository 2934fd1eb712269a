"""Queries that run each streaming job to completion on a table in a data directory and return its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsift.cleaning.identity import deduplicate_devices
from cardsift.models.scoring import train_on_facts
from cardsift.plans.fact_loads import import_facts
from cardsift.plans.statistics import statistics_table
from cardsift.schema import CORE_COLUMNS, DEVICE_COLUMNS, MONTH
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.warehouse import Warehouse
from cardsift.sources.tables import (
    FACTS,
    FEED,
    IDENTITY,
    MESSAGES,
    read_table,
    stream_table,
)
from cardsift.streaming import alerts, ingest, monitors
from cardsift.streaming.runner import await_all


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty fact table, dropping duplicates."""
    facts = FactTable(Warehouse.fresh(spark))
    await_all(ingest.append_feed(stream_table(spark, data_dir, FEED), facts))
    return facts.read().select(*CORE_COLUMNS, "record_id", MONTH)


def stream_upsert_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new rows and corrections into the fact table and return the monthly statistics."""
    facts = import_facts(read_table(spark, data_dir, FACTS), Warehouse.fresh(spark))
    await_all(ingest.merge_feed(stream_table(spark, data_dir, FEED), facts))
    statistics = statistics_table(facts).read()
    return statistics.select(
        MONTH, "total_transactions", "total_fraud", "fraud_rate_pct", "fraud_amt"
    )


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payment messages and return the valid ones."""
    warehouse = Warehouse.fresh(spark)
    payments = warehouse.table("instant_payments", partition_by=MONTH)
    dead_letters = warehouse.table("dead_letters")
    await_all(
        ingest.ingest_messages(
            stream_table(spark, data_dir, MESSAGES), payments, dead_letters
        )
    )
    return payments.read().select("message_id", *CORE_COLUMNS)


def stream_identity_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich feed records with device data as they arrive."""
    warehouse = Warehouse.fresh(spark)
    devices = warehouse.table("devices")
    enriched = warehouse.table("enriched_feed", partition_by="batch_no")
    devices.replace(deduplicate_devices(read_table(spark, data_dir, IDENTITY)))
    await_all(
        ingest.enrich_feed(stream_table(spark, data_dir, FEED), devices, enriched)
    )
    return enriched.read().select(
        "record_id",
        "transactionid",
        "card1",
        "isfraud",
        "has_identity",
        *DEVICE_COLUMNS,
    )


def stream_daily_fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily fraud totals from a stream of the stored transactions."""
    totals = Warehouse.fresh(spark).table("daily_fraud_totals")
    await_all(
        monitors.maintain_daily_totals(stream_table(spark, data_dir, FACTS), totals)
    )
    return totals.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly data quality counts for the feed."""
    counts = Warehouse.fresh(spark).table("hourly_quality")
    await_all(monitors.monitor_quality(stream_table(spark, data_dir, FEED), counts))
    return counts.read()


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per fraudulent transaction above the risk threshold."""
    alerts_table = Warehouse.fresh(spark).table("high_risk_alerts")
    await_all(alerts.alert_high_risk(stream_table(spark, data_dir, FEED), alerts_table))
    return alerts_table.read()


def stream_card_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that are at least ten times the card's previous payment."""
    warehouse = Warehouse.fresh(spark)
    signals = warehouse.table("card_spikes")
    last_payments = warehouse.table("last_payments", partition_by="batch_no")
    await_all(
        alerts.signal_card_spikes(
            stream_table(spark, data_dir, FEED), signals, last_payments
        )
    )
    return signals.read()


def stream_repeated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that pay the same amount at least three times in a 30-minute window."""
    findings = Warehouse.fresh(spark).table(
        "repeated_amounts", partition_by="window_date"
    )
    await_all(
        alerts.find_repeated_amounts(stream_table(spark, data_dir, FEED), findings)
    )
    return findings.read().drop("window_date")


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 6, 1)
) -> DataFrame:
    """Score the feed with a model trained on the stored transactions before ``cutoff``."""
    warehouse = Warehouse.fresh(spark)
    model_path = f"{warehouse.folder}/models/live_scorecard"
    scores = warehouse.table("live_scores")
    train_on_facts(read_table(spark, data_dir, FACTS), cutoff, model_path)
    await_all(
        alerts.score_feed(stream_table(spark, data_dir, FEED), model_path, scores)
    )
    return scores.read()
