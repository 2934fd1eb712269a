"""Fraud rates by card, product, email domain and device."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.cleaning.identity import deduplicate_devices
from cardsift.functions.clock import utc_date
from cardsift.functions.measures import (
    additive_aggregates,
    fraud_amount,
    fraud_counts,
    fraud_rate,
    percentage,
    rollup_metrics,
)
from cardsift.functions.text import normal_domain
from cardsift.reports.periods import with_month
from cardsift.schema import MONTH, UNKNOWN


def dashboard_cross_filter(facts: DataFrame) -> DataFrame:
    """Build a cube of metrics by month, network, card type and product, including all subtotals.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with month as the most significant bit.
    The cube expands its input 16x, so transactions are pre-aggregated to its finest grain.
    """
    dimensions = (MONTH, "card4", "card6", "productcd")
    pre_aggregated = with_month(facts).groupBy(*dimensions).agg(*additive_aggregates())
    cube = pre_aggregated.cube(*dimensions).agg(
        *rollup_metrics(), F.grouping_id().cast("int").alias("rolled_up")
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def fraud_trend_by_card(facts: DataFrame) -> DataFrame:
    """Return each card segment's monthly fraud rate, change from the previous calendar month, and rank in the month."""
    rate = F.col("fraud_rate_pct")
    window = Window.partitionBy("card4", "card6").orderBy(MONTH)
    prev_rate = F.when(
        F.lag(MONTH).over(window) == F.add_months(MONTH, -1), F.lag(rate).over(window)
    )
    return (
        with_month(facts)
        .groupBy(MONTH, "card4", "card6")
        .agg(*fraud_counts(), fraud_rate())
        .withColumn("prev_rate_pct", prev_rate)
        .withColumn(
            "change_points", (rate - F.col("prev_rate_pct")).cast("decimal(9,2)")
        )
        .withColumn(
            "rank_in_month",
            F.rank()
            .over(Window.partitionBy(MONTH).orderBy(rate.desc()))
            .cast("bigint"),
        )
    )


def fraud_rate_alerts(
    facts: DataFrame, days: int = 28, min_z: float = 3.0, min_fraud: int = 3
) -> DataFrame:
    """Find dates when a card segment's fraud rate significantly exceeded its baseline over the preceding ``days``.

    ``z_score`` comes from a two-proportion z-test, so a small segment or a short history needs a larger increase.
    """
    # The window runs over daily aggregates: one row per segment and calendar day.
    lookback = (
        Window.partitionBy("card4", "card6")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-days, -1)
    )
    n, fraud, n_before, fraud_before = map(
        F.col, ("total_transactions", "total_fraud", "n_before", "fraud_before")
    )
    pooled_rate = (fraud + fraud_before) / (n + n_before)
    std_error = F.sqrt(
        F.greatest(pooled_rate * (1 - pooled_rate), F.lit(0)) * (1 / n + 1 / n_before)
    )
    return (
        facts.groupBy(
            utc_date(F.col("transactiondt")).alias("transaction_date"), "card4", "card6"
        )
        .agg(*fraud_counts(), fraud_rate())
        .withColumns(
            {
                "n_before": F.sum(n).over(lookback),
                "fraud_before": F.sum(fraud).over(lookback),
            }
        )
        .withColumn("usual_rate_pct", percentage(fraud_before, n_before))
        .withColumn(
            "z_score", F.try_divide(fraud / n - fraud_before / n_before, std_error)
        )
        .filter((fraud >= min_fraud) & (F.col("z_score") >= min_z))
        .drop("n_before", "fraud_before")
    )


def fraud_by_email_domain(facts: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by payer domain and receiver domain match (``same``, ``other`` or ``unknown``)."""
    normalized = facts.withColumns(
        {
            name: normal_domain(F.col(name))
            for name in ("p_emaildomain", "r_emaildomain")
        }
    )
    payer = F.col("p_emaildomain")
    payee = F.col("r_emaildomain")
    receiver = (
        F.when((payer == UNKNOWN) | (payee == UNKNOWN), UNKNOWN)
        .when(payer == payee, "same")
        .otherwise("other")
    )
    grouped = normalized.groupBy(
        payer.alias("payer_domain"), receiver.alias("receiver")
    )
    return grouped.agg(*fraud_counts(), fraud_rate(), fraud_amount())


def fraud_by_device(export: DataFrame, identity: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by device type and model, deduplicating transactions by ID.

    Transactions without an identity check are grouped separately.
    """
    transactions = export.groupBy("transactionid").agg(
        F.max("isfraud").alias("isfraud")
    )
    return (
        transactions.join(deduplicate_devices(identity), "transactionid", "left")
        .groupBy(
            F.col("devicetype").isNotNull().alias("has_identity"),
            "devicetype",
            "deviceinfo",
        )
        .agg(*fraud_counts(), fraud_rate())
    )
