"""Month-over-month feature drift, used to detect a broken upstream feed or a stale model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import STORED_PERIOD, Period, export_time, utc_month
from cardsift.models.features import feature_name, select_features, traits_sql
from cardsift.schema import MONTH
from cardsift.session import checkpointed

# Bins below this share in both months are pooled, since their fluctuations are sampling noise.
_COMMON_SHARE = 0.01
# Floor on a bin's share, which keeps the logarithm finite when the bin is empty in one month.
_MIN_SHARE = 0.0001
# Conventional PSI thresholds.
_MODERATE, _MAJOR = 0.1, 0.25


def compute_feature_drift(
    export_df: DataFrame, period: Period = STORED_PERIOD
) -> DataFrame:
    """Compute each feature's month-over-month population stability index (``psi``) and ``drift`` level.

    PSI is the sum, over a feature's bins, of the change in share times the log ratio of the shares. Missing values
    form their own bin. Months are compared only if both have rows. Labels are not used.
    """
    features = select_features(export_df.columns)
    seconds = F.col("transactiondt")
    counts_df = checkpointed(
        export_df.filter(period.holds_seconds(seconds))
        .select(
            utc_month(export_time(seconds)).alias(MONTH),
            F.expr(traits_sql(features)).alias("traits"),
        )
        .select(MONTH, F.posexplode("traits").alias("place", "trait"))
        .groupBy(MONTH, "place", "trait")
        .count()
    )

    # The totals have one row per month, so they are safe to broadcast.
    totals_df = (
        counts_df.filter(F.col("place") == 0)
        .groupBy(MONTH)
        .agg(F.sum("count").alias("size"))
    )
    joined_df = counts_df.join(F.broadcast(totals_df), MONTH)
    share = F.col("count") / F.col("size")
    current_df = joined_df.withColumns({"now": share, "before": F.lit(0.0)})
    previous_df = joined_df.withColumns(
        {"now": F.lit(0.0), "before": share, MONTH: F.add_months(MONTH, 1)}
    )

    share_sums = [F.sum(name).alias(name) for name in ("now", "before")]
    current_share, previous_share = (
        F.greatest(name, F.lit(_MIN_SHARE)) for name in ("now", "before")
    )
    drift_level = (
        F.when(F.col("psi") >= _MAJOR, "major")
        .when(F.col("psi") >= _MODERATE, "moderate")
        .otherwise("none")
    )
    return (
        current_df.unionByName(previous_df)
        .groupBy(MONTH, "place", "trait")
        .agg(*share_sums)
        .groupBy(
            MONTH,
            "place",
            F.when(F.greatest("now", "before") >= _COMMON_SHARE, F.col("trait")),
        )
        .agg(*share_sums)
        .groupBy(MONTH, "place")
        .agg(
            F.sum(
                (current_share - previous_share) * F.ln(current_share / previous_share)
            ).alias("psi"),
            *share_sums
        )
        .filter("now > 0 AND before > 0")
        .select(
            MONTH,
            feature_name(features, F.col("place")).alias("feature"),
            "psi",
            drift_level.alias("drift"),
        )
    )
