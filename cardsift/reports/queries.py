"""Report entry points that read tables from a data directory and apply the default parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.clock import Period
from cardsift.reports import (
    amounts,
    cards,
    periods,
    profiles,
    quality,
    rings,
    segments,
    sequences,
    sketches,
    views,
)
from cardsift.sources.tables import EXPORT, FACTS, FEED, IDENTITY, read_table


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, fraud rate and losses for the executive dashboard."""
    return views.fraud_summary(read_table(spark, data_dir, FACTS))


def fraud_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by card network and card type."""
    return views.fraud_by_card(read_table(spark, data_dir, FACTS))


def high_value_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraudulent transactions above the 95th percentile of fraud amounts."""
    return views.high_value_fraud(read_table(spark, data_dir, FACTS))


def month_stats(
    spark: SparkSession, data_dir: str, day: date = date(2018, 1, 1)
) -> DataFrame:
    """Return the volume and fraud rate for the month containing ``day``."""
    return periods.month_stats(read_table(spark, data_dir, FACTS), day)


def fact_period_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2017, 12, 1),
    end: date = date(2018, 1, 1),
) -> DataFrame:
    """Return all transactions from ``start`` (inclusive) to ``end`` (exclusive)."""
    return periods.period_scan(read_table(spark, data_dir, FACTS), Period(start, end))


def avg_fraud_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fraud amount per month."""
    return periods.avg_fraud_amount_by_month(read_table(spark, data_dir, FACTS))


def daily_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and month-to-date losses, and the trailing fraud rate."""
    return periods.daily_fraud_exposure(read_table(spark, data_dir, FACTS))


def fraud_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by weekday and hour."""
    return periods.fraud_by_hour_weekday(read_table(spark, data_dir, FACTS))


def high_risk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent transactions above the risk threshold."""
    return amounts.high_risk_count(read_table(spark, data_dir, FACTS))


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review workload and loss coverage for each candidate risk threshold."""
    return amounts.risk_threshold_sweep(read_table(spark, data_dir, FACTS))


def high_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean amount of fraudulent transactions above the 95th percentile."""
    return amounts.high_value_summary(read_table(spark, data_dir, FACTS))


def high_value_fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraudulent transactions above the 95th percentile for their month and card network."""
    return amounts.high_value_fraud_by_segment(read_table(spark, data_dir, FACTS))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts within each product."""
    return amounts.amount_outliers(read_table(spark, data_dir, FACTS))


def top_fraud_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest fraudulent transactions per month, including ties."""
    return amounts.top_fraud_per_month(read_table(spark, data_dir, FACTS))


def repeated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud amounts that recur within a month."""
    return amounts.repeated_amounts(read_table(spark, data_dir, FACTS))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and fraud rate per amount bucket."""
    return amounts.amount_histogram(read_table(spark, data_dir, FACTS))


def lag_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the previous one on the same card network."""
    return sequences.lag_spike(read_table(spark, data_dir, FACTS))


def lead_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each transaction with the next one on the same card network."""
    return sequences.lead_probe(read_table(spark, data_dir, FACTS))


def running_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative fraud loss and count at each transaction."""
    return sequences.running_fraud(read_table(spark, data_dir, FACTS))


def fraud_spike_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 spikes between consecutive fraud amounts on the same card network."""
    return sequences.top_fraud_spikes(read_table(spark, data_dir, FACTS))


def probe_then_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small payments immediately followed by a large fraudulent transaction on the same card."""
    return cards.probe_then_fraud(read_table(spark, data_dir, EXPORT))


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its card's activity over the preceding hour and day."""
    return cards.card_velocity(read_table(spark, data_dir, EXPORT))


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of transactions with the same card and amount."""
    return cards.card_testing_bursts(read_table(spark, data_dir, EXPORT))


def dashboard_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subtotals by month, network, card type and product."""
    return segments.dashboard_cross_filter(read_table(spark, data_dir, FACTS))


def fraud_trend_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in fraud rate for each card segment."""
    return segments.fraud_trend_by_card(read_table(spark, data_dir, FACTS))


def fraud_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a card segment's fraud rate spiked."""
    return segments.fraud_rate_alerts(read_table(spark, data_dir, FACTS))


def fraud_by_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by payer email domain."""
    return segments.fraud_by_email_domain(read_table(spark, data_dir, FACTS))


def fraud_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud metrics by device type and model."""
    return segments.fraud_by_device(
        read_table(spark, data_dir, EXPORT), read_table(spark, data_dir, IDENTITY)
    )


def dq_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality warnings in the export."""
    return quality.quality_counts(read_table(spark, data_dir, EXPORT))


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows with an anomalous amount."""
    return quality.amount_anomalies(read_table(spark, data_dir, EXPORT))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and conflicting keys in the export."""
    return quality.duplicate_keys(read_table(spark, data_dir, EXPORT))


def out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export rows that do not belong to any fact table partition."""
    return quality.out_of_range_rows(read_table(spark, data_dir, EXPORT))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pending feed batch against the fact table."""
    return quality.feed_reconciliation(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, FEED)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of each day's records."""
    return quality.late_arrival_report(read_table(spark, data_dir, FEED))


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage between the identity export and the transaction sources."""
    return quality.identity_coverage(
        read_table(spark, data_dir, EXPORT),
        read_table(spark, data_dir, FEED),
        read_table(spark, data_dir, IDENTITY),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and distinct values for every column of the transaction and identity exports."""
    return profiles.column_profile(
        {name: read_table(spark, data_dir, name) for name in (EXPORT, IDENTITY)}
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each numeric feature for fraudulent and legitimate transactions."""
    return profiles.numeric_profile(read_table(spark, data_dir, EXPORT))


def category_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    return profiles.category_top_values(read_table(spark, data_dir, EXPORT))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric features and the label."""
    return profiles.feature_correlations(read_table(spark, data_dir, EXPORT))


def approx_high_value_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize high-value fraud using an approximate percentile threshold."""
    return sketches.approx_high_value_fraud(read_table(spark, data_dir, FACTS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate amount percentiles per month and label."""
    return sketches.approx_amount_quantiles(read_table(spark, data_dir, FACTS))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and defrauded cards."""
    return sketches.approx_distinct_cards(read_table(spark, data_dir, EXPORT))


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent amounts per month."""
    return sketches.approx_frequent_amounts(read_table(spark, data_dir, FACTS))


def card_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of cards connected by shared devices."""
    return rings.card_device_rings(
        read_table(spark, data_dir, EXPORT), read_table(spark, data_dir, IDENTITY)
    )


def card_fraud_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's shortest distance to a known fraud card in the card-device graph."""
    return rings.card_fraud_distance(
        read_table(spark, data_dir, EXPORT), read_table(spark, data_dir, IDENTITY)
    )
