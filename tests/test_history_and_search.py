"""Tests for the transaction audit history and fact table search."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from cardsift.functions.clock import DAY, Period
from cardsift.plans import expected_sql, fact_loads, history, upkeep
from cardsift.reports.search import SearchCriteria, search
from cardsift.sinks.quarantine import quarantine_table
from cardsift.sources.tables import FACTS, FEED, read_table
from tests.builders import (
    JUNE_FIRST,
    make_fact,
    make_facts_df,
    feed,
    generate_facts,
    record,
    rows_scanned,
    values,
)
from tests.compare import assert_matches_sql


def test_history_updates_are_idempotent_and_order_independent(
    spark, warehouse, odd_dir
):
    history_table = history.history_table(warehouse)
    records = read_table(spark, odd_dir, FEED)
    history.initialize_history(read_table(spark, odd_dir, FACTS), history_table)
    batches = [
        records.filter(f"pmod(record_id, 2) = {remainder}") for remainder in (1, 0, 1)
    ]
    reports = [history.extend_history(batch, history_table) for batch in batches]
    assert_matches_sql(
        history.versions(history_table), expected_sql.TRANSACTION_HISTORY, odd_dir
    )
    assert (
        quarantine_table(history_table).read().count()
        == reports[0].rows_rejected + reports[1].rows_rejected
        > 0
    )
    upkeep.compact(history_table)
    assert_matches_sql(
        history.versions(history_table), expected_sql.TRANSACTION_HISTORY, odd_dir
    )


def test_point_in_time_query_returns_version_as_of_timestamp(spark, warehouse):
    history_table = history.history_table(warehouse)
    history.initialize_history(make_facts_df(spark, make_fact(1)), history_table)
    replay, chargeback, reversal = (
        record(n, transactionid=1, isfraud=flag) for n, flag in ((1, 0), (2, 1), (4, 0))
    )
    history.extend_history(
        feed(spark, replay, chargeback, record(3), reversal), history_table
    )
    assert values(history.versions(history_table), "version_no", "record_id") == [
        (1, None),
        (1, 3),
        (2, 2),
        (3, 4),
    ]
    snapshots = (
        history.known_at(history_table, JUNE_FIRST + timedelta(minutes=minute))
        for minute in (1, 2, 4)
    )
    assert [values(df, "transactionid", "isfraud") for df in snapshots] == [
        [(1, 0)],
        [(1, 1)],
        [(1, 0), (3, 0)],
    ]


def test_selective_searches_use_data_skipping_after_load_and_merge(spark, warehouse):
    table = fact_loads.import_facts(generate_facts(spark, 40 * DAY, every=5), warehouse)
    n_december_rows = 31 * DAY / 5
    night_criteria = SearchCriteria(
        period=Period(datetime(2017, 12, 15), datetime(2017, 12, 15, 6))
    )
    fraud_criteria = SearchCriteria(
        isfraud=1, period=Period.month_of(date(2017, 12, 1))
    )
    for batch in (
        None,
        feed(
            spark,
            record(
                1, transactionid=0, transactiondt=0, isfraud=1, transactionamt="9000"
            ),
        ),
    ):
        if batch:
            fact_loads.merge_delivery(batch, table)
        for criteria in (night_criteria, fraud_criteria):
            result_df = search(table.read(), criteria)
            assert (
                0 < result_df.count() <= rows_scanned(result_df) < n_december_rows / 5
            )
            assert all("2017-12-01" in path for path in result_df.inputFiles())
    assert values(
        search(table.read(), SearchCriteria(above=Decimal(1995), network="velora")),
        "transactionamt",
    ) == [9000]
    assert search(table.read(), SearchCriteria()).count() == 40 * DAY / 5
