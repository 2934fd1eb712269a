"""Report tests for properties that result set comparisons miss: ordering, parameters, pruning, skew and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from cardsift.functions.clock import DAY, Period
from cardsift.plans.fact_loads import import_facts
from cardsift.reports import (
    amounts,
    cards,
    periods,
    segments,
    sequences,
    sketches,
    views,
)
from cardsift.session import configured
from cardsift.sources.tables import EXPORT, FACTS, read_table
from tests.builders import make_fact, make_facts_df, feed, record, values
from tests.compare import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def odd_facts(spark, odd_dir):
    return read_table(spark, odd_dir, FACTS)


@pytest.fixture
def sample_facts(spark, data_root):
    return read_table(spark, str(data_root / "sf0.1"), FACTS).repartition(8)


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (views.fraud_summary, lambda row: row.transaction_month),
        (views.fraud_by_card, lambda row: -row.fraud_rate_pct),
        (views.high_value_fraud, lambda row: -row.transactionamt),
        (
            amounts.top_fraud_per_month,
            lambda row: (row.transaction_month, row.rank_in_month),
        ),
    ],
)
def test_reports_return_sorted_rows(sample_facts, report, key):
    keys = [key(row) for row in report(sample_facts).collect()]
    assert len(set(keys)) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    "report", [sequences.lag_spike, sequences.lead_probe, sequences.running_fraud]
)
def test_limit_returns_earliest_rows_of_full_result(odd_facts, report):
    all_rows = sorted(collect_rows(report(odd_facts)), key=lambda row: (row[1], row[0]))
    assert collect_rows(report(odd_facts, limit=100)) == all_rows[:100]


def test_high_value_fraud_excludes_amount_equal_to_percentile(spark):
    # With 21 amounts the 95th percentile falls exactly on the 20th.
    df = make_facts_df(
        spark,
        *(make_fact(n, amount=n, isfraud=1) for n in range(1, 22)),
        make_fact(0, amount=None, isfraud=1),
    )
    assert values(views.high_value_fraud(df), "transactionid") == [21]
    assert collect_rows(amounts.high_value_summary(df)) == [(20.0, 1, Decimal(21))]


def test_reports_without_any_fraud(spark):
    non_fraud_df = make_facts_df(spark, make_fact(1))
    assert (
        collect_rows(views.high_value_fraud(non_fraud_df))
        == collect_rows(amounts.high_value_fraud_by_segment(non_fraud_df))
        == []
    )
    assert collect_rows(sequences.top_fraud_spikes(non_fraud_df)) == []
    assert collect_rows(amounts.high_value_summary(non_fraud_df)) == [(None, 0, None)]
    assert collect_rows(sketches.approx_high_value_fraud(non_fraud_df)) == [
        (0, None, 0, None)
    ]


def test_month_stats_handles_mid_month_dates_and_empty_months(spark):
    df = make_facts_df(
        spark,
        make_fact(1, 31 * DAY - 0.5, isfraud=1),
        make_fact(2),
        make_fact(3),
        make_fact(4, 31 * DAY),
    )
    assert collect_rows(periods.month_stats(df, date(2017, 12, 24))) == [
        (date(2017, 12, 24), 3, Decimal("33.33"))
    ]
    assert collect_rows(periods.month_stats(df, date(2020, 2, 29))) == [
        (date(2020, 2, 29), 0, None)
    ]


def test_risk_threshold_is_exclusive(spark):
    df = make_facts_df(
        spark,
        *(
            make_fact(n, amount=amount, isfraud=1)
            for n, amount in enumerate(["50", "50.01", None])
        ),
    )
    assert collect_rows(amounts.high_risk_count(df, Decimal(50))) == [(Decimal(50), 1)]


def test_threshold_sweep_matches_per_threshold_counts(odd_facts):
    thresholds = [Decimal(1000), Decimal("0.01"), Decimal(25), Decimal(25)]
    counts = sorted(
        {
            tuple(amounts.high_risk_count(odd_facts, threshold).first())
            for threshold in thresholds
        }
    )
    assert (
        values(
            amounts.risk_threshold_sweep(odd_facts, thresholds),
            "amt_threshold",
            "flagged_count",
        )
        == counts
    )


def test_alert_fires_only_for_day_and_segment_of_injected_fraud_spike(spark):
    rows = [
        make_fact(
            n,
            day * DAY + offset,
            card4=network,
            isfraud=int(n < (15 if (day, network) == (6, None) else 3)),
        )
        for day in range(9)
        for offset, network in enumerate(["velora", None])
        for n in range(60)
    ]
    alerts = segments.fraud_rate_alerts(make_facts_df(spark, *rows))
    assert values(alerts, "transaction_date", "card4", "usual_rate_pct") == [
        (date(2017, 12, 7), None, 5)
    ]


def test_period_reports_prune_month_partitions(odd_facts, warehouse):
    stored_df = import_facts(odd_facts, warehouse).read()

    def get_scanned_months(report_df):
        return {
            path.split("transaction_month=")[1][:7] for path in report_df.inputFiles()
        }

    period = Period(datetime(2017, 12, 31, 12), date(2018, 2, 1))
    assert get_scanned_months(periods.month_stats(stored_df, date(2018, 1, 9))) == {
        "2018-01"
    }
    assert get_scanned_months(periods.period_scan(stored_df, period)) == {
        "2017-12",
        "2018-01",
    }
    assert_same_rows(
        collect_rows(periods.period_scan(stored_df, period)),
        collect_rows(periods.period_scan(odd_facts, period)),
    )


def test_daily_totals_roll_up_to_monthly_summary(odd_facts):
    rolled_up = periods.summary_from_daily_totals(periods.daily_totals(odd_facts))
    expected = views.fraud_summary(odd_facts)
    assert (rolled_up.dtypes, collect_rows(rolled_up)) == (
        expected.dtypes,
        collect_rows(expected),
    )


@pytest.mark.parametrize("tasks", ["1", "3", "8", "24", "40", "320"])
def test_card_velocity_matches_brute_force_regardless_of_slice_boundaries(spark, tasks):
    rng = Random(tasks)
    hot_timestamps = [
        -(2**63),
        2**63 - 1,
        10 * DAY,
        11 * DAY,
        11 * DAY + 1,
        *[20 * DAY] * 4,
        *[30 * DAY] * 3,
    ]
    payments = [
        (
            rng.choice([1, 1, 1, 2, n]),
            rng.choice([*hot_timestamps, rng.randrange(25 * DAY)]),
            n,
        )
        for n in range(500)
    ]
    expected = []
    for card, ts, txn_id in payments:
        ages = [
            ts - other_ts
            for other_card, other_ts, _ in payments
            if other_card == card and other_ts < ts
        ]
        n_last_day = sum(age <= DAY for age in ages)
        gap_seconds = min((age for age in ages if age < 2**63), default=None)
        expected.append(
            (
                card,
                ts,
                txn_id,
                10,
                sum(age <= 3600 for age in ages),
                n_last_day,
                10 * n_last_day,
                gap_seconds,
            )
        )
    export = feed(
        spark,
        *(
            record(txn_id, card1=card, transactiondt=ts)
            for card, ts, txn_id in payments
        ),
    )
    with configured(spark, {"spark.sql.shuffle.partitions": tasks}):
        assert_same_rows(collect_rows(cards.card_velocity(export)), expected)


@pytest.mark.parametrize(
    "report", [sequences.lag_spike, sequences.running_fraud, cards.card_velocity]
)
def test_partitions_stay_balanced_with_single_card_network_and_timestamp(spark, report):
    time_expr = "5L" if report is cards.card_velocity else "timestamp_seconds(5)"
    constants = [
        "'velora' AS card4",
        "1L AS card1",
        "1S AS isfraud",
        "CAST(1 AS DECIMAL(12, 2)) AS transactionamt",
    ]
    df = spark.range(40_000).selectExpr(
        "id AS transactionid", f"{time_expr} AS transactiondt", *constants
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows_per_task = Counter(
            row[-1]
            for row in collect_rows(
                report(df).withColumn("task", F.spark_partition_id())
            )
        )
    assert (
        sum(rows_per_task.values()) == 40_000 and max(rows_per_task.values()) < 12_000
    )


def group_amounts_by(df, *group_cols):
    amounts_by_key = defaultdict(list)
    for *key, amount in collect_rows(
        periods.with_month(df).select(*group_cols, "transactionamt").dropna()
    ):
        amounts_by_key[tuple(key)].append(amount)
    return {key: sorted(group_amounts) for key, group_amounts in amounts_by_key.items()}


def assert_quantile_within_tolerance(sorted_amounts, estimate, quantile):
    n_below = bisect_left(sorted_amounts, estimate)
    n_at_or_below = bisect_right(sorted_amounts, estimate)
    n = len(sorted_amounts)
    assert (
        n_below < n_at_or_below
        and n_below <= (quantile + 0.001) * n + 1
        and n_at_or_below >= (quantile - 0.001) * n - 1
    )


def test_approximate_percentiles_stay_within_rank_error_bound(sample_facts):
    groups = group_amounts_by(sample_facts, "transaction_month", "isfraud")
    estimates = sketches.approx_amount_quantiles(sample_facts).collect()
    assert len(estimates) == 6 * len(groups)
    for month, flag, percent, n_amounts, amount in estimates:
        assert n_amounts == len(groups[month, flag])
        assert_quantile_within_tolerance(groups[month, flag], amount, percent / 100)


def test_aggregates_above_approximate_threshold_are_exact(sample_facts):
    fraud_amounts = group_amounts_by(sample_facts, "isfraud")[(1,)]
    n_amounts, threshold, n_cases, mean = sketches.approx_high_value_fraud(
        sample_facts
    ).first()
    high_amounts = [amount for amount in fraud_amounts if amount > threshold]
    assert_quantile_within_tolerance(fraud_amounts, threshold, 0.95)
    assert (n_amounts, n_cases) == (len(fraud_amounts), len(high_amounts)) and abs(
        mean - sum(high_amounts) / len(high_amounts)
    ) <= Decimal("0.005")


def test_frequent_amounts_include_all_heavy_hitters_and_exclude_rare_values(
    sample_facts,
):
    estimates = {
        (month, amount): rest
        for month, amount, *rest in sketches.approx_frequent_amounts(
            sample_facts
        ).collect()
    }
    assert estimates
    for (month,), month_amounts in group_amounts_by(
        sample_facts, "transaction_month"
    ).items():
        for amount, count in Counter(month_amounts).items():
            if (month, amount) in estimates:
                assert count >= 0.004 * len(month_amounts)
                assert estimates[month, amount] == [
                    pytest.approx(count, abs=0.001 * len(month_amounts)),
                    len(month_amounts),
                ]
            else:
                assert count < 0.005 * len(month_amounts)


def test_distinct_card_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, data_root
):
    export = read_table(spark, str(data_root / "sf0.1"), EXPORT)
    exact_counts_sql = """
        WITH uses AS (
            SELECT card1, isfraud = 1 AS hit, date_trunc('month', DATE '2017-12-01' + to_seconds(transactiondt)) AS m
            FROM raw_transactions WHERE card1 IS NOT NULL AND transactiondt BETWEEN 0 AND 18316799)
        SELECT until::DATE, count(*) FILTER (m = until), count(DISTINCT card1) FILTER (m = until),
               count(DISTINCT card1) FILTER (m = until AND hit),
               count(DISTINCT card1), count(DISTINCT card1) FILTER (hit)
        FROM uses JOIN (SELECT DISTINCT m AS until FROM uses) ON m <= until GROUP BY 1 ORDER BY 1"""
    estimates = sorted(collect_rows(sketches.approx_distinct_cards(export)))
    for estimated, exact in zip(
        estimates,
        collect_rows(run_sql(exact_counts_sql, data_root / "sf0.1")),
        strict=True,
    ):
        assert estimated[:2] == exact[:2] and estimated[2:] == pytest.approx(
            exact[2:], rel=0.03
        )
    assert sorted(
        collect_rows(
            sketches.approx_distinct_cards(export.union(export).repartition(11)).drop(
                "n_rows"
            )
        )
    ) == [(month, *card_counts) for month, _, *card_counts in estimates]
