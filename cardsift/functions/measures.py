"""Metrics shared by the fraud reports. Amounts stay decimal, and each metric is rounded only once."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.schema import MONEY, MONEY_SUM


def is_fraud() -> Column:
    """Return whether the row is labelled as fraud."""
    return F.col("isfraud") == 1


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return F.try_divide(count.cast("decimal(20,0)") * 100, total).cast("decimal(9,2)")


def amount_ratio(amount: Column, base: Column) -> Column:
    """Return ``amount / base`` to two decimal places, or null if ``base`` is 0.

    Integer division on cents is exact and much faster than decimal division.
    """
    amount_cents, base_cents = (
        F.rint(F.abs(value).cast("double") * 100).cast("bigint")
        for value in (amount, base)
    )
    hundredths = F.call_function(
        "div", amount_cents * 200 + base_cents, F.nullif(base_cents * 2, F.lit(0))
    )
    sign = F.when((amount < 0) == (base < 0), Decimal("0.01")).otherwise(
        Decimal("-0.01")
    )
    return (hundredths * sign).cast("decimal(15,2)")


def mean_from_totals(amount_sum: Column, amount_count: Column) -> Column:
    """Return the mean rounded to cents. Spark's ``avg`` rounds to six decimals first, so it can be off by a cent."""
    return F.try_divide(amount_sum.cast(MONEY_SUM), amount_count).cast(MONEY)


def mean_amount(amount: Column | str = "transactionamt") -> Column:
    """Return an aggregate for the mean of the non-null amounts."""
    return mean_from_totals(F.sum(amount), F.count(amount))


def total_amount(amount: Column | str) -> Column:
    """Return an aggregate for the sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def fraud_amount() -> Column:
    """Return an aggregate for the total amount of fraudulent transactions."""
    return total_amount(F.when(is_fraud(), F.col("transactionamt"))).alias("fraud_amt")


def fraud_counts() -> list[Column]:
    """Return aggregates for the total and fraudulent transaction counts."""
    return [
        F.count("*").alias("total_transactions"),
        F.sum("isfraud").alias("total_fraud"),
    ]


def fraud_rate() -> Column:
    """Return an aggregate for the fraud rate as a percentage."""
    return percentage(F.sum("isfraud"), F.count("*")).alias("fraud_rate_pct")


def additive_aggregates() -> list[Column]:
    """Return additive aggregates that can be rolled up into rates and means at a coarser grain."""
    return [
        *fraud_counts(),
        F.count("transactionamt").alias("amount_count"),
        total_amount("transactionamt").alias("amount_sum"),
        fraud_amount(),
    ]


def rollup_metrics() -> list[Column]:
    """Roll up :func:`additive_aggregates` into transaction counts, fraud rate, mean amount and fraud amount."""
    return [
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_fraud").alias("total_fraud"),
        percentage(F.sum("total_fraud"), F.sum("total_transactions")).alias(
            "fraud_rate_pct"
        ),
        mean_from_totals(F.sum("amount_sum"), F.sum("amount_count")).alias("avg_amt"),
        total_amount("fraud_amt").alias("fraud_amt"),
    ]
