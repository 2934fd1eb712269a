"""Tests for reprocessing quarantined records and compacting the fact table."""

import json
from datetime import date, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cardsift.cleaning.repairs import from_unix_seconds
from cardsift.errors import SourceError
from cardsift.functions.clock import DAY, EXPORT_ORIGIN_UNIX, Period
from cardsift.plans import fact_loads, upkeep
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.quarantine import quarantine_table
from tests.builders import (
    JUNE_FIRST,
    Interruption,
    make_fact,
    make_facts_df,
    feed,
    inject_failure_once,
    record,
    values,
)
from tests.compare import assert_same_rows, collect_rows

DECEMBER = date(2017, 12, 1)
JANUARY = date(2018, 1, 1)
IN_UNIX_SECONDS = EXPORT_ORIGIN_UNIX + 100
IN_JULY = 215 * DAY


def test_repaired_records_merge_in_arrival_order_without_data_loss_on_failure(
    spark, warehouse, monkeypatch
):
    table = FactTable(warehouse)
    later_timestamp = JUNE_FIRST + timedelta(microseconds=1)
    delivery_df = feed(
        spark,
        record(
            1,
            transactiondt=IN_UNIX_SECONDS,
            transactionamt="5",
            received_at=later_timestamp,
        ),
        record(2, transactionid=1, received_at=JUNE_FIRST),
        record(3, transactiondt=IN_UNIX_SECONDS, transactionamt="5"),
        record(4, transactionid=3),
        record(5, transactiondt=IN_UNIX_SECONDS, transactionamt="inf"),
    )
    fact_loads.merge_delivery(delivery_df, table, "night")
    inject_failure_once(monkeypatch, FactTable, "merge")
    with pytest.raises(Interruption):
        upkeep.readmit(table, "night", from_unix_seconds)

    reports = [upkeep.readmit(table, "night", from_unix_seconds) for _ in range(2)]
    assert [(report.rows_extracted, report.rows_loaded) for report in reports] == [
        (3, 1),
        (1, 0),
    ]
    assert values(table.read(), "transactionid", "transactionamt") == [(1, 5), (3, 10)]
    [(source, reason, record_json)] = values(
        quarantine_table(table).read(), "source", "reason", "record"
    )
    assert (source, reason) == ("delivery", "transactionamt_infinite")
    assert json.loads(record_json)["transactiondt"] == IN_UNIX_SECONDS


def test_reprocessing_loads_records_within_extended_period(spark, warehouse):
    fact_loads.merge_delivery(
        feed(spark, record(1, transactiondt=IN_JULY)), FactTable(warehouse), "night"
    )
    extended_table = FactTable(warehouse, period=Period(DECEMBER, date(2018, 8, 1)))
    upkeep.readmit(extended_table, "night")
    assert extended_table.months() == [date(2018, 7, 1)]
    assert (
        upkeep.readmit(extended_table, "night").rows_extracted
        == quarantine_table(extended_table).read().count()
        == 0
    )


def test_conflicting_export_rows_cannot_be_reprocessed(spark, warehouse):
    table = FactTable(warehouse)
    fact_loads.load_export(
        feed(spark, record(1), record(1, isfraud=1)), table, "export"
    )
    with pytest.raises(SourceError, match="no delivery"):
        upkeep.readmit(table, "export")


def test_compaction_preserves_rows_sorts_within_files_and_skips_compacted_months(
    spark, warehouse
):
    december_df = make_facts_df(
        spark, *(make_fact(n, 1000 - n, isfraud=int(n % 7 == 0)) for n in range(400))
    ).repartition(12)
    table = fact_loads.import_facts(
        december_df.union(make_facts_df(spark, make_fact(1, 40 * DAY))), warehouse
    )
    expected_rows = collect_rows(table.read())
    january_files = table.read([JANUARY]).inputFiles()
    half_december_bytes = max(values(upkeep.file_layout(table), "n_bytes")) // 2 + 1

    assert upkeep.compact(table, half_december_bytes).details["months"] == [DECEMBER]
    assert values(upkeep.file_layout(table), "n_rows", "n_files") == [(1, 1), (400, 2)]
    assert upkeep.compact(table).rows_loaded == 400
    assert upkeep.compact(table).details["months"] == []

    assert_same_rows(collect_rows(table.read()), expected_rows)
    assert table.read([JANUARY]).inputFiles() == january_files
    [path] = table.read([DECEMBER]).inputFiles()
    parquet_rows = collect_rows(
        pq.ParquetFile(urlparse(path).path).read().select(["isfraud", "transactiondt"])
    )
    assert parquet_rows == sorted(parquet_rows)


def test_compaction_limits_rows_sorted_per_task(spark, warehouse):
    event_times = [
        *range(250),
        *(days * DAY + n for days in (40, 70, 100) for n in range(60)),
    ]
    fragmented_df = make_facts_df(
        spark, *(make_fact(n, event_time) for n, event_time in enumerate(event_times))
    ).repartition(8)
    table = fact_loads.import_facts(fragmented_df, warehouse)
    expected_rows = collect_rows(table.read())

    assert upkeep.compact(table, file_rows=100).rows_loaded == len(event_times)
    assert values(upkeep.file_layout(table), "n_rows", "n_files") == [
        (60, 1),
        (60, 1),
        (60, 1),
        (250, 3),
    ]
    assert upkeep.compact(table, file_rows=100).details["months"] == []
    assert_same_rows(collect_rows(table.read()), expected_rows)


def test_compaction_writes_each_month_in_a_separate_task(spark, warehouse):
    fragmented_df = make_facts_df(
        spark, *(make_fact(n, n % 3 * 35 * DAY) for n in range(90))
    ).repartition(4)
    table = fact_loads.import_facts(fragmented_df, warehouse)
    upkeep.compact(table)
    task_ids = [
        path.rpartition("/part-")[2].partition("-")[0]
        for path in table.read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 3
