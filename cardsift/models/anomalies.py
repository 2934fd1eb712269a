"""Unsupervised anomaly detection using a histogram-based outlier score (HBOS; Goldstein and Dengel, 2012)."""

from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.models.features import NO_TRAIT, feature_name, select_features, traits_sql
from cardsift.schema import KEY
from cardsift.session import checkpointed, written

# Floor on a trait's relative frequency, so that a single typo cannot dominate a score.
_MIN_SHARE = 0.001


def compute_anomaly_scores(cases: DataFrame) -> DataFrame:
    """Return each case's ``anomaly_score``, in bits, and the ``top_feature`` that contributes most to it.

    The surprisal of a trait (an encoded feature value) is the negative log of its relative frequency among cases that
    have the feature. The score is the sum, over a case's features, of its surprisal minus the feature's mean surprisal.
    Scores average zero, so a case does not score higher merely for having more populated fields.
    """
    features = select_features(cases.columns)
    # Traits have low cardinality, so dictionary-encoded Parquet is much smaller than a checkpoint.
    traits = (
        written(cases.select(*KEY, F.expr(traits_sql(features)).alias("traits")))
        .select(*KEY, F.posexplode("traits").alias("place", "trait"))
        .filter(F.col("trait") != NO_TRAIT)
    )
    counts = checkpointed(traits.groupBy("place", "trait").count())

    # The broadcast tables are small: one row per feature, or one per frequent trait (at most 1,000 per feature).
    feature_totals = counts.groupBy("place").agg(F.sum("count").alias("size"))
    frequencies = counts.join(F.broadcast(feature_totals), "place").withColumn(
        "share", F.col("count") / F.col("size")
    )
    surprisal = -F.log2(F.greatest("share", F.lit(_MIN_SHARE)))
    mean_surprisals = frequencies.groupBy("place").agg(
        F.sum(F.col("share") * surprisal).alias("usual")
    )
    frequent_traits = frequencies.filter(F.col("share") > _MIN_SHARE).select(
        "place", "trait", surprisal.alias("surprise")
    )

    excess_surprisal = F.coalesce("surprise", F.lit(-log2(_MIN_SHARE))) - F.col("usual")
    return (
        traits.join(F.broadcast(frequent_traits), ["place", "trait"], "left")
        .join(F.broadcast(mean_surprisals), "place")
        .groupBy(*KEY)
        .agg(
            F.round(F.sum(excess_surprisal), 6).alias("anomaly_score"),
            feature_name(features, F.max_by("place", excess_surprisal)).alias(
                "top_feature"
            ),
        )
    )
