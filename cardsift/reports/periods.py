"""Reports on the fact table by time period."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.clock import Period, utc_date, utc_hour, utc_month
from cardsift.functions.measures import (
    additive_aggregates,
    fraud_amount,
    fraud_counts,
    fraud_rate,
    is_fraud,
    mean_amount,
    percentage,
    rollup_metrics,
)
from cardsift.schema import CORE_COLUMNS, MONEY_SUM, MONTH
from cardsift.session import create_literal_df


def with_month(facts: DataFrame) -> DataFrame:
    """Add ``transaction_month`` if missing. An existing partition column is kept to preserve partition pruning."""
    return (
        facts
        if MONTH in facts.columns
        else facts.withColumn(MONTH, utc_month(F.col("transactiondt")))
    )


def period_scan(facts: DataFrame, period: Period) -> DataFrame:
    """Return the transactions in ``period``, pruning partitions if the table is partitioned by month."""
    if MONTH in facts.columns:
        facts = facts.filter(F.col(MONTH).isin(period.months()))
    return facts.filter(period.holds(F.col("transactiondt"))).select(*CORE_COLUMNS)


def month_stats(facts: DataFrame, day: date) -> DataFrame:
    """Return one row with the transaction count and fraud rate (null if no transactions) for the month of ``day``."""
    return period_scan(facts, Period.month_of(day)).agg(
        F.lit(day).alias("target_month"),
        F.count("*").alias("total_transactions"),
        fraud_rate(),
    )


def monthly_fraud_metrics(facts: DataFrame) -> DataFrame:
    """Compute the transaction count, fraud count, fraud rate and fraud amount per month."""
    return (
        with_month(facts)
        .groupBy(MONTH)
        .agg(*fraud_counts(), fraud_rate(), fraud_amount())
    )


def partition_counts(facts: DataFrame, period: Period) -> DataFrame:
    """Return the row count and time range of every month in ``period`` to reveal empty or incomplete partitions."""
    months_df = create_literal_df(
        facts.sparkSession,
        [{MONTH: month} for month in period.months()],
        f"{MONTH} date",
    )
    timestamps_df = (
        with_month(facts)
        .filter(F.col(MONTH).isin(period.months()))
        .select(MONTH, "transactiondt")
    )
    return (
        timestamps_df.unionByName(months_df, allowMissingColumns=True)
        .groupBy(MONTH)
        .agg(
            F.count("transactiondt").alias("n_rows"),
            F.min("transactiondt").alias("first_at"),
            F.max("transactiondt").alias("last_at"),
        )
    )


def avg_fraud_amount_by_month(facts: DataFrame) -> DataFrame:
    """Compute the fraud count and mean fraud amount per month to show whether fraud is shifting to larger amounts."""
    fraud_df = with_month(facts).filter(is_fraud())
    return fraud_df.groupBy(MONTH).agg(
        F.count("*").alias("fraud_cases"), mean_amount().alias("avg_fraud_amt")
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Compute additive metrics per day. Supports batch and streaming DataFrames."""
    return facts.groupBy(
        utc_date(F.col("transactiondt")).alias("transaction_date")
    ).agg(*additive_aggregates())


def summary_from_daily_totals(daily_df: DataFrame) -> DataFrame:
    """Roll up :func:`daily_totals` into the monthly fraud summary without rescanning the transactions."""
    monthly_df = daily_df.groupBy(
        F.trunc("transaction_date", "month").alias(MONTH)
    ).agg(*rollup_metrics(), F.sum("amount_count").alias("amount_count"))
    is_loss_known = (F.col("amount_count") > 0) | (
        F.col("total_fraud") != F.col("total_transactions")
    )
    return monthly_df.select(
        MONTH,
        "total_transactions",
        "total_fraud",
        "fraud_rate_pct",
        F.col("avg_amt").alias("avg_transaction_amt"),
        F.when(is_loss_known, F.col("fraud_amt")).alias("total_fraud_amt"),
    ).orderBy(MONTH)


def daily_fraud_exposure(facts: DataFrame) -> DataFrame:
    """Compute daily and month-to-date fraud totals and the trailing seven-day fraud rate."""
    # Both windows run on daily aggregates, so they process only one row per calendar day.
    mtd_window = Window.partitionBy(F.trunc("transaction_date", "month")).orderBy(
        "transaction_date"
    )
    window_7d = Window.orderBy(F.unix_date("transaction_date")).rangeBetween(-6, 0)
    fraud_rate_7d = percentage(
        F.sum("total_fraud").over(window_7d),
        F.sum("total_transactions").over(window_7d),
    )
    return (
        daily_totals(facts)
        .withColumn("fraud_rate_7d_pct", fraud_rate_7d)
        .select(
            "transaction_date",
            "total_transactions",
            "total_fraud",
            "fraud_amt",
            F.sum("total_fraud").over(mtd_window).alias("mtd_fraud"),
            F.sum("fraud_amt").over(mtd_window).cast(MONEY_SUM).alias("mtd_fraud_amt"),
            "fraud_rate_7d_pct",
        )
    )


def fraud_by_hour_weekday(facts: DataFrame) -> DataFrame:
    """Compute transaction volume and fraud rate by UTC weekday (Monday = 1) and hour."""
    ts = F.col("transactiondt")
    grouped = facts.groupBy(
        (F.weekday(utc_date(ts)) + 1).alias("day_of_week"),
        utc_hour(ts).alias("hour_of_day"),
    )
    return grouped.agg(*fraud_counts(), fraud_rate())
