"""Approximate reports built on fixed-size, mergeable sketches, so raw rows are never shuffled."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.clock import STORED_PERIOD, Period, export_time, utc_month
from cardsift.functions.measures import is_fraud, mean_amount
from cardsift.reports.periods import with_month
from cardsift.schema import MONEY, MONTH

# Percentiles have a relative rank error of at most 1/5,000.
_RANK_ACCURACY = 5000
# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_REGISTER_BITS = 15
# This many counters keep the frequency error below 0.05% of the row count.
_TRACKED_AMOUNTS = 6000


def approx_high_value_fraud(facts: DataFrame, percent: int = 95) -> DataFrame:
    """Return one row with an approximate percentile of fraud amounts and the exact count and mean of those above it."""
    fraud = facts.filter(is_fraud())
    n_amounts, threshold = fraud.agg(
        F.count("transactionamt"),
        F.percentile_approx("transactionamt", percent / 100, _RANK_ACCURACY),
    ).first()
    return fraud.filter(F.col("transactionamt") > F.lit(threshold)).agg(
        F.lit(n_amounts).cast("bigint").alias("n_amounts"),
        F.lit(threshold).cast(MONEY).alias("threshold"),
        F.count("*").alias("n_cases"),
        mean_amount().alias("avg_amt"),
    )


def approx_amount_quantiles(
    facts: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate amount percentiles, with one row per month, label and percentile."""
    estimates = F.percentile_approx(
        "transactionamt", [percent / 100 for percent in percents], _RANK_ACCURACY
    )
    return (
        with_month(facts)
        .filter(F.col("transactionamt").isNotNull())
        .groupBy(MONTH, "isfraud")
        .agg(
            F.count("*").alias("n_amounts"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("estimates"),
        )
        .select(
            MONTH, "isfraud", "n_amounts", F.explode("estimates").alias("pct", "amount")
        )
        .select(MONTH, "isfraud", "pct", "n_amounts", "amount")
    )


def approx_distinct_cards(
    export: DataFrame, period: Period = STORED_PERIOD
) -> DataFrame:
    """Estimate distinct counts of active and defrauded cards, per month and cumulatively over ``period``."""
    seconds = F.col("transactiondt")
    monthly = (
        export.filter(F.col("card1").isNotNull() & period.holds_seconds(seconds))
        .groupBy(utc_month(export_time(seconds)).alias(MONTH))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("card1", _REGISTER_BITS).alias("active_cards"),
            F.hll_sketch_agg(F.when(is_fraud(), F.col("card1")), _REGISTER_BITS).alias(
                "fraud_cards"
            ),
        )
    )
    metrics = ("active_cards", "fraud_cards")
    # The unpartitioned window processes only one row per month.
    to_date = {
        f"{metric}_to_date": F.hll_union_agg(metric).over(Window.orderBy(MONTH))
        for metric in metrics
    }
    return monthly.withColumns(to_date).withColumns(
        {name: _estimate(F.col(name)) for name in (*metrics, *to_date)}
    )


def approx_frequent_amounts(facts: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return amounts estimated to occur in at least ``min_share`` of a month's transactions, regardless of label."""
    top_k = F.expr(
        f"approx_top_k(transactionamt, {ceil(2 / min_share)}, {_TRACKED_AMOUNTS})"
    )
    return (
        with_month(facts)
        .filter(F.col("transactionamt").isNotNull())
        .groupBy(MONTH)
        .agg(top_k.alias("frequent"), F.count("*").alias("month_rows"))
        .select(
            MONTH,
            F.inline("frequent").alias("transactionamt", "estimated_count"),
            "month_rows",
        )
        .filter(F.col("estimated_count") >= F.col("month_rows") * min_share)
    )


def _estimate(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch. The self-union makes the result independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
