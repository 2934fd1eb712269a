"""Tests for fact table loads: quarantine, write modes, idempotency and failure recovery."""

import json
from contextlib import suppress
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from cardsift.errors import RejectedRowsError, SourceError, TargetError
from cardsift.functions.clock import DAY
from cardsift.operators import lookup
from cardsift.plans import (
    expected_sql,
    fact_loads,
    publishing,
    scheduled,
    statistics,
    upkeep,
)
from cardsift.plans.run_report import RunReport
from cardsift.plans.sql_script import run_script
from cardsift.reports.amounts import high_risk_count
from cardsift.reports.periods import month_stats
from cardsift.schema import CORE_COLUMNS
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.quarantine import quarantine_table
from cardsift.sinks.warehouse import Mode, Table
from cardsift.sources.tables import EXPORT, FACTS, FEED, MESSAGES, read_table
from tests.builders import (
    Interruption,
    make_fact,
    make_facts_df,
    feed,
    inject_catalog_failure,
    inject_failure_once,
    record,
    values,
)
from tests.compare import assert_matches_sql, collect_rows

DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)
IN_JANUARY = 40 * DAY


@pytest.fixture
def stored(spark, warehouse) -> FactTable:
    """Return a fact table seeded with transaction 1 in December and transaction 2 in January."""
    return fact_loads.import_facts(
        make_facts_df(spark, make_fact(1), make_fact(2, IN_JANUARY)), warehouse
    )


def read_amounts_by_transaction_id(table: FactTable) -> dict:
    return dict(values(table.read(), "transactionid", "transactionamt"))


def test_every_export_row_is_loaded_deduplicated_or_quarantined(spark, stored):
    duplicates_after_cleaning = [
        record(3, transactionamt=amount) for amount in ("5", "5.001")
    ]
    conflicting = [record(4, card4=network) for network in ("a", "a", None)]
    export_df = feed(
        spark, *duplicates_after_cleaning, *conflicting, record(3, transactionamt="inf")
    )
    fact_loads.load_export(export_df, stored)
    report = fact_loads.load_export(export_df, stored)

    assert read_amounts_by_transaction_id(stored) == {3: 5} and stored.months() == [
        DECEMBER
    ]
    assert (report.rows_extracted, report.rows_loaded, report.rows_rejected) == (
        6,
        1,
        4,
    )
    assert report.details["rows_repeated"] == 1
    quarantined = values(quarantine_table(stored).read(), "reason", "record")
    assert [reason for reason, _ in quarantined] == ["key_conflict"] * 3 + [
        "transactionamt_infinite"
    ]
    assert json.loads(quarantined[-1][1])["transactionamt"] == "inf"


def test_rejected_exports_leave_table_unchanged(spark, stored):
    with pytest.raises(RejectedRowsError):
        fact_loads.load_export(
            feed(spark, record(3), record(4, transactiondt=-1)), stored, strict=True
        )
    with pytest.raises(SourceError, match="no rows"):
        fact_loads.load_export(feed(spark), stored)
    with pytest.raises(SourceError, match="isFraud"):
        fact_loads.load_export(feed(spark, record(3)).drop("isfraud"), stored)
    assert read_amounts_by_transaction_id(stored) == {1: 10, 2: 10}


def test_reload_month_overwrites_only_target_partition_and_can_empty_it(spark, stored):
    december_files = stored.read([DECEMBER]).inputFiles()
    invalid_records = [
        record(5, transactiondt=seconds, card4="x" * 30)
        for seconds in (100, IN_JANUARY)
    ]
    export_df = feed(
        spark, record(3), record(4, transactiondt=IN_JANUARY), *invalid_records
    )
    fact_loads.reload_month(export_df, stored, date(2018, 1, 20))
    assert (
        read_amounts_by_transaction_id(stored) == {1: 10, 4: 10}
        and quarantine_table(stored).read().count() == 1
    )

    fact_loads.reload_month(feed(spark, record(3)), stored, JANUARY)
    assert (
        stored.read().inputFiles() == december_files
        and quarantine_table(stored).read().count() == 0
    )


def test_append_skips_existing_keys_and_supports_fail_and_replace_modes(spark, stored):
    delivery_df = feed(
        spark,
        record(1, transactionamt="99"),
        record(3),
        record(4, transactionid=3, transactionamt="7"),
    )
    reports = [fact_loads.append_delivery(delivery_df, stored) for _ in range(2)]
    assert [
        (report.rows_loaded, report.details["rows_skipped"]) for report in reports
    ] == [(1, 2), (0, 3)]
    assert read_amounts_by_transaction_id(stored) == {1: 10, 2: 10, 3: 10}
    with pytest.raises(TargetError):
        fact_loads.append_delivery(delivery_df, stored, mode=Mode.FAIL)
    fact_loads.append_delivery(delivery_df, stored, mode=Mode.REPLACE)
    assert read_amounts_by_transaction_id(stored) == {1: 99, 3: 10}


def test_merge_rewrites_only_affected_partitions_and_ignores_stale_records(
    spark, stored
):
    january_files = stored.read([JANUARY]).inputFiles()
    delivery_df = feed(
        spark, record(8, transactionid=1, transactionamt=None), record(9)
    )
    reports = [fact_loads.merge_delivery(delivery_df, stored) for _ in range(2)]
    counts = [
        [report.details[kind] for kind in ("inserted", "updated", "unchanged")]
        for report in reports
    ]
    assert counts == [[1, 1, 0], [0, 0, 2]]
    fact_loads.merge_delivery(
        feed(spark, record(7, transactionid=1, transactionamt="77")), stored
    )
    assert (
        read_amounts_by_transaction_id(stored) == {1: None, 2: 10, 9: 10}
        and stored.read([JANUARY]).inputFiles() == january_files
    )


@pytest.mark.parametrize(("limit", "buckets"), [(0, None), (20_000, None), (0, 3)])
def test_loads_above_broadcast_threshold_match_expected_sql(
    spark, warehouse, odd_dir, monkeypatch, limit, buckets
):
    # With a 20,000-byte threshold, the keys of some months are broadcast and the other months are shuffled.
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    FactTable(warehouse, buckets=buckets).replace(read_table(spark, odd_dir, FACTS))
    table = FactTable(warehouse)
    delivery_df = read_table(spark, odd_dir, FEED)
    for load, sql_name in (
        (fact_loads.append_delivery, "FACT_APPEND_LOAD"),
        (fact_loads.merge_delivery, "FACT_UPSERT"),
    ):
        load(delivery_df, table)
        upkeep.compact(table)
        reference_sql = (
            f"SELECT {', '.join(CORE_COLUMNS)} FROM ({getattr(expected_sql, sql_name)})"
        )
        assert_matches_sql(table.read().select(*CORE_COLUMNS), reference_sql, odd_dir)
    assert max(values(upkeep.file_layout(table), "n_files")) == (buckets or 1)


@pytest.mark.parametrize("buckets", [3, 8, 20])
def test_merge_into_bucketed_table_shuffles_only_incoming_rows(
    spark, warehouse, monkeypatch, capsys, buckets
):
    table = FactTable(warehouse, buckets=buckets)
    table.replace(make_facts_df(spark, make_fact(1), make_fact(2)))
    original_draft = Table.draft

    def explain_and_draft(target, df):
        if target.buckets:
            df.explain()
        return original_draft(target, df)

    monkeypatch.setattr(Table, "draft", explain_and_draft)
    fact_loads.merge_delivery(feed(spark, record(2, isfraud=1), record(3)), table)
    # The plan lists the operators from the writer down to the target table scan first, then the incoming branch.
    plan_above_scan, bucketed_scan, _ = capsys.readouterr().out.partition(
        "Bucketed: true"
    )
    assert bucketed_scan and "Exchange" not in plan_above_scan


@pytest.mark.parametrize("load", [fact_loads.append_delivery, scheduled.nightly_load])
def test_delivery_without_valid_records_leaves_table_unchanged(spark, stored, load):
    assert load(feed(spark), stored).rows_extracted == 0
    assert load(feed(spark, record(3, isfraud=None)), stored).rows_rejected == 1
    assert read_amounts_by_transaction_id(stored) == {1: 10, 2: 10}


def test_nightly_load_refreshes_statistics_for_affected_months_only_after_merge(
    spark, stored, monkeypatch
):
    statistics.refresh_statistics(stored)
    stats_table = statistics.statistics_table(stored)
    chargeback_df = feed(spark, record(1, isfraud=1))
    files_before = set(stats_table.read().inputFiles())

    inject_failure_once(monkeypatch, Table, "publish", call=2)
    with pytest.raises(Interruption):
        scheduled.nightly_load(chargeback_df, stored)
    assert (
        values(stored.read(), "isfraud") == [0, 0]
        and set(stats_table.read().inputFiles()) == files_before
    )

    scheduled.nightly_load(chargeback_df, stored)
    assert values(stats_table.read(), "transaction_month", "fraud_rate_pct") == [
        (DECEMBER, 100),
        (JANUARY, 0),
    ]
    assert [
        "2018-01-01" in path
        for path in files_before & set(stats_table.read().inputFiles())
    ] == [True]


def test_multi_partition_merge_is_atomic_at_every_failure_point(
    spark, stored, monkeypatch
):
    updates_df = feed(
        spark,
        record(1, transactionamt="7"),
        record(2, transactiondt=IN_JANUARY, transactionamt="7"),
    )
    merge_args = fact_loads.receive(updates_df, stored, RunReport("merge", "night"))
    for failure_point in count(1):
        with monkeypatch.context() as patched, suppress(Interruption):
            inject_catalog_failure(patched, failure_point)
            stored.merge(*merge_args)
            break
        assert read_amounts_by_transaction_id(stored) == {1: 10, 2: 10}
    assert failure_point > 1 and read_amounts_by_transaction_id(stored) == {1: 7, 2: 7}
    assert (
        month_stats(stored.read(), JANUARY).inputFiles()
        == stored.read([JANUARY]).inputFiles()
    )
    assert all("2018-01-01" in path for path in stored.read([JANUARY]).inputFiles())


def test_quarantine_accumulates_across_nightly_loads_without_duplicates_on_rerun(
    spark, stored
):
    delivery_dfs = [
        feed(spark, record(3, isfraud=None)),
        feed(spark, record(4, transactionamt="inf")),
    ]
    for delivery_df in delivery_dfs * 2:
        scheduled.nightly_load(delivery_df, stored)
    assert values(quarantine_table(stored).read(), "reason") == [
        "isfraud_null",
        "transactionamt_infinite",
    ]


@pytest.mark.parametrize("load", [fact_loads.merge_delivery, scheduled.catch_up])
def test_records_with_null_received_at_or_record_id_are_quarantined(
    spark, stored, load
):
    load(
        feed(
            spark,
            record(3, received_at=None, record_id=None),
            record(4, record_id=None),
            record(5),
        ),
        stored,
    )
    assert read_amounts_by_transaction_id(stored) == {1: 10, 2: 10, 5: 10}
    assert values(quarantine_table(stored).read(), "reason") == [
        "received_at_null",
        "record_id_null",
    ]


@pytest.mark.parametrize(
    "load",
    [
        fact_loads.load_export,
        fact_loads.merge_delivery,
        fact_loads.append_delivery,
        scheduled.catch_up,
    ],
)
def test_load_scans_source_once(spark, stored, load):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = feed(spark, *map(record, range(80))).repartition(8).checkpoint()
    load(source_df.mapInArrow(count_rows, source_df.schema), stored)
    # The empty-export check also scans one of the eight partitions.
    assert 80 <= rows_read.value <= 100


@pytest.mark.parametrize("after_the_merge", [False, True])
def test_catch_up_resumes_after_interruption_with_same_run_log_and_table(
    spark, warehouse, odd_dir, monkeypatch, after_the_merge
):
    table = fact_loads.import_facts(read_table(spark, odd_dir, FACTS), warehouse)
    feed_df = read_table(spark, odd_dir, FEED)
    assert scheduled.catch_up(feed_df, table, last=date(2018, 5, 31)).details[
        "days"
    ] == [date(2018, 5, 31)]

    inject_failure_once(monkeypatch, FactTable, "merge", after=after_the_merge)
    with pytest.raises(Interruption):
        scheduled.catch_up(feed_df, table, days_per_merge=1)
    assert scheduled.finished_daily_runs(table).count() == 1

    assert scheduled.catch_up(feed_df, table).details["days"] == [
        date(2018, 6, day) for day in (1, 2, 4)
    ]
    assert scheduled.catch_up(feed_df, table).details["days"] == []
    run_log_df = scheduled.finished_daily_runs(table)
    assert_matches_sql(run_log_df, expected_sql.DAILY_LOADS_RESUME, odd_dir)
    upsert_sql = f"SELECT * EXCLUDE (change_kind) FROM ({expected_sql.FACT_UPSERT})"
    assert_matches_sql(table.read().select(*CORE_COLUMNS), upsert_sql, odd_dir)
    assert quarantine_table(table).read().count() == sum(
        values(run_log_df, "rows_rejected")
    )


def test_multi_source_load_reports_row_counts_per_source(spark, warehouse, odd_dir):
    table = FactTable(warehouse, lineage=fact_loads.SOURCE_LINEAGE)
    source_dfs = [read_table(spark, odd_dir, name) for name in (EXPORT, FEED, MESSAGES)]
    report = fact_loads.load_sources(*source_dfs, table)
    loaded_counts = dict(table.read().groupBy("source").count().collect())
    rejected_counts = dict(
        quarantine_table(table).read().groupBy("source").count().collect()
    )
    assert report.details == {
        name: {
            "rows_extracted": source_df.count(),
            "rows_rejected": rejected_counts[name],
            "rows_loaded": loaded_counts[name],
        }
        for name, source_df in zip(fact_loads.SOURCES, source_dfs)
    }


def test_published_views_are_queryable_by_name_and_reflect_later_loads(spark, stored):
    publishing.publish_views(stored)
    summary_view, by_card_view, high_value_view = publishing.publish_views(stored)
    assert spark.sql(f"SELECT * FROM {high_value_view}").count() == 0

    fact_loads.merge_delivery(
        feed(spark, record(1, isfraud=1), record(3, isfraud=1, transactionamt="50")),
        stored,
    )
    assert values(spark.sql(f"SELECT * FROM {summary_view}"), "total_fraud_amt") == [
        0,
        60,
    ]
    assert values(spark.sql(f"SELECT * FROM {by_card_view}"), "fraud_rate_pct") == [
        Decimal("66.67")
    ]
    assert values(
        spark.newSession().sql(f"SELECT * FROM {high_value_view}"), "transactionid"
    ) == [3]


def test_published_table_functions_match_reports(spark, warehouse, odd_dir):
    table = fact_loads.import_facts(read_table(spark, odd_dir, FACTS), warehouse)
    publishing.publish_functions(table)
    expected_by_call = {
        "month_stats('2018-01-20')": month_stats(table.read(), date(2018, 1, 20)),
        "month_stats('2030-01-01')": month_stats(table.read(), date(2030, 1, 1)),
        "high_risk_count()": high_risk_count(table.read()),
        "high_risk_count(25)": high_risk_count(table.read(), Decimal(25)),
    }
    log_df = run_script(
        ";".join(f"SELECT * FROM {call}" for call in expected_by_call), warehouse
    )
    for (_, path), expected_df in zip(
        values(log_df, "statement_no", "result_path"),
        expected_by_call.values(),
        strict=True,
    ):
        result_df = spark.read.parquet(path)
        assert (result_df.dtypes, collect_rows(result_df)) == (
            expected_df.dtypes,
            collect_rows(expected_df),
        )


def test_queue_for_review_skips_already_queued_transactions(spark, warehouse):
    facts_df = make_facts_df(
        spark, make_fact(1, amount=2000, isfraud=1), make_fact(2, amount=500, isfraud=1)
    )
    queue = warehouse.table("queue")
    assert (
        publishing.queue_for_review(facts_df, queue, Decimal(5000)).rows_loaded
        == queue.read().count()
        == 0
    )
    assert publishing.queue_for_review(facts_df, queue).details == {
        "threshold": 1000,
        "flagged": 1,
    }
    assert publishing.queue_for_review(facts_df, queue, Decimal(100)).rows_loaded == 1
    assert values(queue.read(), "transactionid") == [1, 2]
