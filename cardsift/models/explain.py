"""Global feature importance for the scorecard, and explanations for each flagged case.

A feature's *contribution* to a case is the weight of the case's bin minus the feature's mean weight over all cases.
Missing values have zero weight. A case's contributions sum to the difference between its log odds and the mean.
For a linear model, assuming independent features, these are its Shapley values (Lundberg and Lee, 2017).
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.models.features import feature_name, select_features, hash_to_slot
from cardsift.models.scorecard import get_slot_weights, with_score
from cardsift.schema import KEY
from cardsift.session import checkpointed, create_literal_df


def explain(
    model: PipelineModel, cases_df: DataFrame, flag_at: float = 0.2, reasons: int = 3
) -> DataFrame:
    """Return ranked feature contributions for ``cases_df``, which must have the model's training columns.

    Rows with scope ``overall`` rank all features by mean absolute contribution. Rows with scope ``case`` list the top
    ``reasons`` features by contribution, with their values, for each case that scores at least ``flag_at``.
    """
    features = select_features(cases_df.columns)
    is_flagged = F.col("score") >= flag_at
    values = F.expr(
        f"array({', '.join(f'string({feature.value})' for feature in features)})"
    )
    scored_df = checkpointed(
        with_score(model, cases_df).select(
            *KEY, "score", "traits", F.when(is_flagged, values).alias("values")
        )
    )

    # This table has one row per model weight, plus one per feature for cases with no weighted bin.
    weight = F.col("weight")
    n_cases = F.col("count")
    feature_window = Window.partitionBy("place")
    weights_df = checkpointed(
        _explode_feature_weights(scored_df, model)
        .groupBy("place", "weight")
        .count()
        .withColumn(
            "mean",
            F.sum(n_cases * weight).over(feature_window)
            / F.sum(n_cases).over(feature_window),
        )
    )
    contribution = weight - F.col("mean")
    overall_df = weights_df.groupBy("place").agg(
        F.lit("overall").alias("scope"),
        (F.sum(n_cases * F.abs(contribution)) / F.sum(n_cases)).alias("contribution"),
    )
    per_case_df = (
        _explode_feature_weights(scored_df.filter(is_flagged), model)
        .join(F.broadcast(weights_df.select("place", "mean").distinct()), "place")
        .select(
            *KEY,
            "score",
            "place",
            F.get("values", "place").alias("value"),
            contribution.alias("contribution"),
        )
        .withColumn("scope", F.lit("case"))
    )

    return (
        _rank_contributions(per_case_df, *KEY)
        .filter(F.col("feature_rank") <= reasons)
        .unionByName(_rank_contributions(overall_df, "scope"), allowMissingColumns=True)
        .select(
            "scope",
            *KEY,
            "score",
            "feature_rank",
            feature_name(features, F.col("place")).alias("feature"),
            F.col("value").alias("feature_value"),
            "contribution",
        )
    )


def _rank_contributions(contributions_df: DataFrame, *partition_cols: str) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("contribution"), "place"
    )
    return contributions_df.withColumn("feature_rank", F.row_number().over(rank_window))


def _explode_feature_weights(scored_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return one row per case and feature, with the feature index (``place``) and the ``weight`` of the case's bin."""
    records = [
        {"slot": slot, "weight": weight}
        for slot, weight in get_slot_weights(model).items()
    ]
    weights_df = create_literal_df(
        scored_df.sparkSession, records, "slot int, weight double"
    )
    bins_df = scored_df.select("*", F.posexplode("traits").alias("place", "trait"))
    return bins_df.join(
        F.broadcast(weights_df), hash_to_slot(F.col("trait")) == F.col("slot"), "left"
    ).fillna({"weight": 0.0})
