"""Fact table reports based on transaction amount."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.clock import utc_date
from cardsift.functions.measures import (
    fraud_counts,
    fraud_rate,
    is_fraud,
    mean_amount,
    percentage,
    total_amount,
)
from cardsift.operators.lookup import join_group_metrics
from cardsift.operators.quantiles import amount_percentiles
from cardsift.reports.periods import with_month
from cardsift.schema import CORE_COLUMNS, KEY, MONEY, MONTH

RISK_THRESHOLD = Decimal("1000.00")
CANDIDATE_THRESHOLDS = (50, 100, 250, 500, 1000, 2500, 5000)
HISTOGRAM_EDGES = (0, 1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000)


def high_risk_cases(facts: DataFrame, threshold: Decimal = RISK_THRESHOLD) -> DataFrame:
    """Return fraudulent transactions with an amount strictly above ``threshold``."""
    return facts.filter(is_fraud() & (F.col("transactionamt") > threshold)).select(
        *CORE_COLUMNS
    )


def high_risk_count(facts: DataFrame, threshold: Decimal = RISK_THRESHOLD) -> DataFrame:
    """Return a single row with ``threshold`` and the number of :func:`high_risk_cases`."""
    cases_df = high_risk_cases(facts, threshold)
    return cases_df.agg(
        F.lit(threshold).cast(MONEY).alias("amt_threshold"),
        F.count("*").alias("flagged_count"),
    )


def risk_threshold_sweep(
    facts: DataFrame, thresholds: Sequence[int | Decimal] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Return the flagged count and amount, their shares of all fraud, and the peak daily count for each threshold.

    Only fraud cases with a positive amount are included. They are scanned once and pre-aggregated by day and
    threshold band.
    """
    amount = F.col("transactionamt")
    n_exceeded = sum(
        ((amount > threshold).cast("int") for threshold in set(thresholds)),
        start=F.lit(0),
    )
    is_flagged = F.col("place") < F.col("exceeded")
    daily_df = (
        facts.filter(is_fraud() & (amount > 0))
        .groupBy(
            utc_date(F.col("transactiondt")).alias("day"), n_exceeded.alias("exceeded")
        )
        .agg(F.count("*").alias("cases"), F.sum(amount).alias("lost"))
        .select(
            "*",
            F.posexplode(F.lit(sorted(set(thresholds))).cast(f"array<{MONEY}>")).alias(
                "place", "limit"
            ),
        )
        .groupBy("limit", "day", is_flagged.alias("flagged"))
        .agg(F.sum("cases").alias("cases"), total_amount("lost").alias("lost"))
    )
    flagged_count = F.when(F.col("flagged"), F.col("cases")).otherwise(0)
    flagged_amount = total_amount(F.when(F.col("flagged"), F.col("lost")))
    return daily_df.groupBy(F.col("limit").alias("amt_threshold")).agg(
        F.sum(flagged_count).alias("flagged_count"),
        flagged_amount.alias("flagged_amt"),
        percentage(F.sum(flagged_count), F.sum("cases")).alias("case_share_pct"),
        percentage(
            flagged_amount * 100, (total_amount("lost") * 100).cast("decimal(20,0)")
        ).alias("loss_share_pct"),
        F.max(flagged_count).alias("busiest_day_cases"),
    )


def high_value_summary(facts: DataFrame, percent: int = 95) -> DataFrame:
    """Summarize manual review workload in one row: a fraud amount percentile and the count and mean of cases above."""
    fraud_df = facts.filter(is_fraud())
    threshold = amount_percentiles(fraud_df, [], "transactionamt", [percent]).first()[0]
    return fraud_df.filter(F.col("transactionamt") > F.lit(threshold)).agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.count("*").alias("n_cases"),
        mean_amount().alias("avg_amt"),
    )


def high_value_fraud_by_segment(facts: DataFrame, percent: int = 95) -> DataFrame:
    """Return fraudulent transactions above the given fraud amount percentile for their month and card network."""
    group_cols = [MONTH, "card4"]
    fraud_df = (
        with_month(facts).filter(is_fraud()).select(*KEY, "transactionamt", *group_cols)
    )
    thresholds_df = amount_percentiles(
        fraud_df, group_cols, "transactionamt", [percent]
    ).toDF(*group_cols, "threshold")
    return (
        join_group_metrics(fraud_df, thresholds_df, group_cols)
        .filter(F.col("transactionamt") > F.col("threshold"))
        .withColumn("threshold", F.col("threshold").cast("double"))
    )


def amount_outliers(facts: DataFrame, reach: int = 3) -> DataFrame:
    """Return transactions with an amount more than ``reach`` interquartile ranges outside their product's quartiles."""
    scaled_iqr = (F.col("p75") - F.col("p25")) * reach
    fences_df = amount_percentiles(
        facts, ["productcd"], "transactionamt", [25, 75]
    ).select(
        "productcd",
        (F.col("p25") - scaled_iqr).cast("decimal(16,4)").alias("lower_fence"),
        (F.col("p75") + scaled_iqr).cast("decimal(16,4)").alias("upper_fence"),
    )
    df = join_group_metrics(
        facts.select(*KEY, "transactionamt", "productcd", "isfraud"),
        fences_df,
        ["productcd"],
    )
    return df.filter(
        ~F.col("transactionamt").between(F.col("lower_fence"), F.col("upper_fence"))
    )


def top_fraud_per_month(facts: DataFrame, top: int = 5) -> DataFrame:
    """Return each month's largest fraud cases, ordered by month and rank. Ties share a rank; null amounts rank first.

    Ranking distinct amounts instead of rows avoids sending a whole month to one task, even when most rows are tied.
    """
    fraud_df = (
        with_month(facts)
        .filter(is_fraud())
        .withColumn("level", F.struct(MONTH, "transactionamt"))
    )
    rank_window = Window.partitionBy(MONTH).orderBy(
        F.desc_nulls_first("transactionamt")
    )
    ranks_df = (
        fraud_df.groupBy(MONTH, "transactionamt")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            F.struct(MONTH, "transactionamt").alias("level"),
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias(
                "rank_in_month"
            ),
        )
        .filter(F.col("rank_in_month") <= top)
    )
    # Safe to broadcast: ranks_df has at most `top` rows per calendar month.
    top_df = fraud_df.join(F.broadcast(ranks_df), "level").select(
        *CORE_COLUMNS, MONTH, "rank_in_month"
    )
    return top_df.orderBy(MONTH, "rank_in_month", "transactiondt", "transactionid")


def repeated_amounts(facts: DataFrame, min_count: int = 2) -> DataFrame:
    """Return fraud amounts that repeat within a month, a sign of automated card testing at a fixed amount."""
    return (
        with_month(facts)
        .filter(is_fraud() & F.col("transactionamt").isNotNull())
        .groupBy(MONTH, "transactionamt")
        .agg(
            F.count("*").alias("n_cases"),
            F.min("transactiondt").alias("first_at"),
            F.max("transactiondt").alias("last_at"),
        )
        .filter(F.col("n_cases") >= min_count)
    )


def amount_histogram(
    facts: DataFrame, edges: Sequence[int | Decimal] = HISTOGRAM_EDGES
) -> DataFrame:
    """Return the transaction volume and fraud rate for each amount bin.

    ``band`` is the number of edges less than or equal to the amount, or -1 for null amounts.
    """
    bin_index = sum(
        ((F.col("transactionamt") >= edge).cast("int") for edge in edges),
        start=F.lit(0),
    )
    bin_edges = F.lit(sorted(edges)).cast(f"array<{MONEY}>")
    return (
        facts.groupBy(F.coalesce(bin_index, F.lit(-1)).alias("band"))
        .agg(*fraud_counts(), fraud_rate())
        .select(
            "band",
            F.get(bin_edges, F.col("band") - 1).alias("lower_amt"),
            F.get(bin_edges, F.col("band")).alias("upper_amt"),
            "total_transactions",
            "total_fraud",
            "fraud_rate_pct",
        )
    )
