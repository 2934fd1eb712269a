"""Tests that streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsift.cleaning.identity import deduplicate_devices
from cardsift.cleaning.screening import validate_transactions
from cardsift.errors import TargetError
from cardsift.functions.clock import DAY, EXPORT_ORIGIN, HOUR
from cardsift.models.scoring import train_on_facts
from cardsift.plans.expected_sql import FACT_UPSERT
from cardsift.plans.fact_loads import import_facts, receive
from cardsift.plans.retention import clear_up
from cardsift.plans.run_report import RunReport
from cardsift.plans.statistics import statistics_table
from cardsift.plans.upkeep import compact, file_layout
from cardsift.reports.periods import monthly_fraud_metrics
from cardsift.schema import CORE_COLUMNS, MONTH
from cardsift.session import configured
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.quarantine import quarantine_table
from cardsift.sinks.warehouse import Table
from cardsift.sources.tables import (
    FACTS,
    FEED,
    IDENTITY,
    MESSAGES,
    read_table,
    stream_table,
)
from cardsift.streaming import alerts, expected_sql, ingest, monitors
from cardsift.streaming.runner import await_all
from tests.builders import (
    JUNE_FIRST,
    feed,
    inject_failure_once,
    generate_facts,
    record,
    rows_scanned,
    shuffle_metrics,
    values,
)
from tests.compare import assert_same_rows, collect_rows, run_sql

ARRIVAL_ORDER = [("received_at", "ascending"), ("record_id", "ascending")]
NEWEST_FIRST = [("received_at", "descending")]


class LandingZone:
    """A source directory that receives an edge-case table as four Parquet files, the second of which is empty."""

    def __init__(self, spark, odd_dir: str, base_dir: Path, name: str, order):
        table = pq.read_table(f"{odd_dir}/{name}.parquet").sort_by(order)
        chunk_size = len(table) // 3
        self.parts = list(
            enumerate(
                [
                    table[:chunk_size],
                    table[:0],
                    table[chunk_size : 2 * chunk_size],
                    table[2 * chunk_size :],
                ]
            )
        )
        self.folder = base_dir / f"{name}.parquet"
        self.folder.mkdir()
        self.deliver(3)
        self.rows = stream_table(spark, str(base_dir), name, files_per_batch=1)

    def deliver(self, n_files: int) -> None:
        for _ in range(n_files):
            index, chunk = self.parts.pop(0)
            pq.write_table(chunk, self.folder / f"{index}.parquet")
            os.utime(self.folder / f"{index}.parquet", (time.time() + index,) * 2)


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    """Return a helper that runs a stream, optionally kills it after a write, then adds the last file and restarts it."""

    def run_stream(start_query, name=FEED, order=ARRIVAL_ORDER, killed_after=None):
        landing_zone = LandingZone(spark, odd_dir, tmp_path, name, order)
        if killed_after:
            inject_failure_once(monkeypatch, Table, *killed_after, after=True)
            with pytest.raises(StreamingQueryException, match="Interruption"):
                await_all(start_query(landing_zone.rows))
        else:
            await_all(start_query(landing_zone.rows))
        landing_zone.deliver(1)
        await_all(start_query(landing_zone.rows))
        await_all(start_query(landing_zone.rows))

    return run_stream


@pytest.fixture
def assert_holds(odd_dir):
    def assert_matches_sql(table, sql):
        expected = run_sql(sql, odd_dir)
        assert len(expected) > 0
        assert_same_rows(
            collect_rows(table.read().select(expected.column_names)),
            collect_rows(expected),
        )

    return assert_matches_sql


@pytest.fixture
def find_repeats(spark, tmp_path):
    """Return a helper that appends records as one file, detects repeated amounts and returns the finished query."""

    def append_and_detect(findings, records, **options):
        feed(spark, *records).coalesce(1).write.parquet(
            str(tmp_path / f"{FEED}.parquet"), mode="append"
        )
        query = alerts.find_repeated_amounts(
            stream_table(spark, str(tmp_path), FEED), findings, **options
        )
        await_all(query)
        return query

    return append_and_detect


def make_payment_record(
    record_id: int, event_time: int, delay: int = 0, **overrides
) -> dict:
    """Build a payment record at ``event_time`` seconds after the export origin, received ``delay`` seconds later."""
    return (
        record(
            record_id,
            transactiondt=event_time,
            received_at=EXPORT_ORIGIN + timedelta(seconds=event_time + delay),
        )
        | overrides
    )


def test_ingest(spark, odd_dir, warehouse, run, assert_holds):
    table = FactTable(warehouse)
    run(lambda df: ingest.append_feed(df, table), killed_after=("append", 2))
    assert_holds(table, expected_sql.STREAM_INGEST)
    rejected_df = validate_transactions(read_table(spark, odd_dir, FEED)).dropna(
        subset="reason"
    )
    assert values(quarantine_table(table).read(), "reason") == values(
        rejected_df, "reason"
    )


@pytest.mark.parametrize("killed_after", [("patch", 2), ("replace", 2)])
def test_upsert_handles_records_in_reverse_arrival_order(
    spark, odd_dir, warehouse, run, assert_holds, killed_after
):
    table = import_facts(read_table(spark, odd_dir, FACTS), warehouse)
    run(
        lambda df: ingest.merge_feed(df, table),
        order=NEWEST_FIRST,
        killed_after=killed_after,
    )
    assert_holds(statistics_table(table), expected_sql.STREAM_UPSERT_FRAUD_SUMMARY)
    upsert_sql = f"SELECT {', '.join(CORE_COLUMNS)} FROM ({FACT_UPSERT})"
    assert_holds(table, upsert_sql)
    compact(table)
    assert_holds(table, upsert_sql)
    assert not any(part.is_patch for part in table.table.parts())


def test_upsert_io_is_proportional_to_batch_size_across_five_months(
    spark, warehouse, tmp_path
):
    table = import_facts(generate_facts(spark, 150 * DAY, every=10), warehouse)
    original_files = set()
    event_times = [(15 + n % 5 * 30) * DAY + 10 * n for n in range(100)]
    batch_df = feed(
        spark,
        *(
            record(n, transactionid=t + n % 2, transactiondt=t, isfraud=1)
            for n, t in enumerate(event_times)
        ),
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            rows_scanned(
                table.rows_near(*receive(batch_df, table, RunReport("look", "batch")))
            )
            < 150 * DAY / 10 / 4
        )

    original_files.update(table.read().inputFiles())
    batch_df.write.parquet(str(tmp_path / f"{FEED}.parquet"))
    await_all(ingest.merge_feed(stream_table(spark, str(tmp_path), FEED), table))
    assert (
        sum(values(file_layout(table), "n_rows"))
        == 150 * DAY / 10 + 100
        == table.read().count() + 50
    )
    assert original_files < set(table.read().inputFiles())
    expected_df = monthly_fraud_metrics(table.read())
    assert_same_rows(
        collect_rows(statistics_table(table).read().select(expected_df.columns)),
        collect_rows(expected_df),
    )


def test_every_message_is_ingested_or_dead_lettered(
    spark, odd_dir, warehouse, run, assert_holds
):
    payments = warehouse.table("payments", MONTH)
    dead_letters = warehouse.table("dead_letters")
    run(
        lambda df: ingest.ingest_messages(df, payments, dead_letters),
        MESSAGES,
        NEWEST_FIRST,
    )
    assert_holds(payments, expected_sql.STREAM_MESSAGE_INGEST)
    with pytest.raises(TargetError, match="not made by a load"):
        clear_up(payments, keep_days=0)
    rejected_df = read_table(spark, odd_dir, MESSAGES).join(
        payments.read(), "message_id", "left_anti"
    )
    dead_letter_df = dead_letters.read().dropna(subset="reason")
    assert values(dead_letter_df, "message_id", "payload") == values(
        rejected_df, "message_id", "payload"
    )


def test_enrichment(spark, odd_dir, warehouse, run, assert_holds):
    devices = warehouse.table("devices")
    enriched = warehouse.table("enriched", "batch_no")
    devices.replace(deduplicate_devices(read_table(spark, odd_dir, IDENTITY)))
    run(
        lambda df: ingest.enrich_feed(df, devices, enriched),
        killed_after=("publish", 3),
    )
    assert_holds(enriched, expected_sql.STREAM_IDENTITY_ENRICHMENT)


def test_daily_totals_include_arbitrarily_late_rows(warehouse, run, assert_holds):
    totals = warehouse.table("totals")
    run(
        lambda df: monitors.maintain_daily_totals(df, totals),
        FACTS,
        "transactionid",
        ("publish", 3),
    )
    assert_holds(totals, expected_sql.STREAM_DAILY_FRAUD_TOTALS)


def test_quality_counts(spark, warehouse, run, assert_holds):
    counts = warehouse.table("counts")
    run(
        lambda df: monitors.monitor_quality(df, counts),
        order="record_id",
        killed_after=("draft", 3),
    )
    assert_holds(counts, expected_sql.STREAM_QUALITY_MONITOR)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_alerts(warehouse, run, assert_holds):
    alerts_table = warehouse.table("alerts")
    run(lambda df: alerts.alert_high_risk(df, alerts_table), killed_after=("append", 3))
    assert_holds(alerts_table, expected_sql.STREAM_HIGH_RISK_ALERTS)


@pytest.mark.parametrize(
    ("write", "snapshot_batches", "kept"),
    [("append", 50, [0, 2, 3]), ("publish", 2, [2, 3])],
)
def test_card_spikes(
    warehouse, run, assert_holds, monkeypatch, write, snapshot_batches, kept
):
    monkeypatch.setattr(alerts, "SNAPSHOT_BATCHES", snapshot_batches)
    signals = warehouse.table("signals")
    last_payments = warehouse.table("last", "batch_no")
    run(
        lambda df: alerts.signal_card_spikes(df, signals, last_payments),
        killed_after=(write, 3),
    )
    assert_holds(signals, expected_sql.STREAM_CARD_SPIKES)
    assert list(map(int, last_payments.partitions())) == kept


def test_late_records_are_processed_if_in_order_per_card_or_routed_to_late_table(
    spark, warehouse, tmp_path
):
    signals = warehouse.table("signals")
    last_payments = warehouse.table("last", "batch_no")
    new_card_records = [record(1, card1=2), record(2, card1=2, transactionamt="5000")]
    out_of_order_record = record(3, transactionamt="900")
    replayed_record = record(11, transactionid=10, transactionamt="800")
    for batch in (
        [record(10)],
        [*new_card_records, out_of_order_record, replayed_record],
        [record(12, card1=2, transactionamt="50000")],
    ):
        feed(spark, *batch).write.parquet(
            str(tmp_path / f"{FEED}.parquet"), mode="append"
        )
        await_all(
            alerts.signal_card_spikes(
                stream_table(spark, str(tmp_path), FEED), signals, last_payments
            )
        )
    assert values(signals.read(), "record_id", "prev_amt") == [(2, 10), (12, 5000)]
    assert values(signals.companion("late").read(), "record_id") == [3]


def test_repeated_amounts(warehouse, run, assert_holds):
    findings = warehouse.table("findings", "window_date")
    run(
        lambda df: alerts.find_repeated_amounts(df, findings),
        killed_after=("publish", 3),
    )
    assert_holds(findings, expected_sql.STREAM_REPEATED_AMOUNTS)


def test_sliding_windows_of_a_payment_share_one_aggregate_row(warehouse, find_repeats):
    payments = [make_payment_record(n, n * HOUR + 30 * 60, card1=n) for n in range(100)]
    query = find_repeats(warehouse.table("findings", "window_date"), payments)
    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert shuffle_metrics(plan, "shuffleRecordsWritten") == [300, 100]


def test_repeated_amounts_deduplicate_ids_across_hours_and_batches(
    spark, warehouse, find_repeats, tmp_path
):
    findings, records = warehouse.table("findings", "window_date"), []
    for hour_boundary in (0, DAY + HOUR):
        for offset in (-1801, -1800, -1201, -600, -1, 0, 599, 600, 1799, 1800):
            edge_cases = [
                {},
                {"transactionid": -1},
                {"transactionid": -1},
                {"transactionamt": "10.004"},
            ]
            edge_cases += [
                {name: None}
                for name in (
                    "card1",
                    "transactionid",
                    "transactiondt",
                    "transactionamt",
                )
            ]
            records += [
                make_payment_record(n, hour_boundary + offset, **overrides)
                for n, overrides in enumerate(edge_cases, len(records))
            ]
    for batch in (records[:34], records[34:122], records[122:]):
        find_repeats(findings, batch)

    (tmp_path / "whole").mkdir()
    pq.write_table(
        feed(spark, *records).toArrow(), tmp_path / "whole" / f"{FEED}.parquet"
    )
    expected = run_sql(expected_sql.STREAM_REPEATED_AMOUNTS, str(tmp_path / "whole"))
    assert len(expected) == 20
    assert_same_rows(
        collect_rows(findings.read().drop("window_date")), collect_rows(expected)
    )


def test_window_state_is_evicted_only_after_allowed_lateness(warehouse, find_repeats):
    findings = warehouse.table("findings", "window_date")
    event_time = 80 * 60 - 1
    find_repeats(
        findings,
        [
            make_payment_record(1, event_time),
            make_payment_record(2, event_time),
            make_payment_record(3, event_time + 2 * DAY, delay=-DAY),
        ],
    )
    find_repeats(findings, [make_payment_record(4, event_time + 2 * DAY, delay=-DAY)])
    find_repeats(
        findings,
        [
            make_payment_record(5, event_time, delay=DAY),
            make_payment_record(6, 3 * DAY),
        ],
    )
    query = find_repeats(findings, [make_payment_record(7, 3 * DAY)])
    assert values(findings.read(), "n_transactions") == [3, 3, 3]
    assert all(
        operator["numRowsRemoved"] for operator in query.lastProgress["stateOperators"]
    )


def test_empty_windows_produce_no_findings(warehouse, find_repeats):
    findings = warehouse.table("findings", "window_date")
    find_repeats(findings, [make_payment_record(1, 0)], min_transactions=0)
    assert values(findings.read(), "n_transactions") == [1, 1, 1]


def test_each_record_is_scored_once_using_only_payment_features(
    spark, odd_dir, warehouse, run
):
    model_path = f"{warehouse.folder}/model"
    scores = warehouse.table("scores")
    train_on_facts(read_table(spark, odd_dir, FACTS), JUNE_FIRST, model_path)
    run(lambda df: alerts.score_feed(df, model_path, scores))
    feed_df = read_table(spark, odd_dir, FEED)
    assert values(scores.read().filter("score BETWEEN 0 AND 1"), "record_id") == values(
        feed_df, "record_id"
    )
    non_feature_columns = (
        "record_id",
        "received_at",
        "transactionid",
        "card1",
        "isfraud",
    )
    scored_df = feed_df.join(scores.read(), "record_id").drop(*non_feature_columns)
    assert scored_df.distinct().count() == scored_df.drop("score").distinct().count()
