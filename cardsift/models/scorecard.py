"""Fraud scorecard: a logistic regression with one weight per frequent feature bin.

The loss is convex, so the same cases give the same model regardless of partitioning, and each score is a simple sum
of weights that can be shown to a fraud analyst. The pipeline has four stages. The first two, the *encoder*, need no
training: they bin the features and hash each bin to a slot in a sparse vector. The other two are fitted: they select
the frequent slots and apply their weights.
"""

from collections.abc import Collection
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.models.case_blocks import Weights, build_case_blocks
from cardsift.models.features import NO_TRAIT, SLOTS, select_features, traits_sql
from cardsift.models.fitting import Past, fit_weights, count_cases_by_period

# Digits beyond this precision depend on the order in which tasks sum their gradients.
SCORE_DIGITS = 8


def build_feature_encoder(columns: Collection[str]) -> PipelineModel:
    """Build the preprocessing pipeline for a source with these columns. It adds ``traits`` and the ``slots`` vector."""
    binning_query = (
        f"SELECT *, {traits_sql(select_features(columns))} AS traits FROM __THIS__"
    )
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, array_remove(traits, {NO_TRAIT}) AS terms FROM ({binning_query})"
            ),
            HashingTF(inputCol="terms", outputCol="slots", numFeatures=SLOTS),
        ]
    )


def train(cases_df: DataFrame) -> PipelineModel:
    """Train on labelled cases and return a pipeline that includes preprocessing. The input is read once."""
    blocks_df = build_case_blocks(cases_df, period=F.lit(0))
    [weights] = fit_weights(
        blocks_df, [Past.before(1, count_cases_by_period(blocks_df))]
    ).values()
    return PipelineModel(
        [*build_feature_encoder(cases_df.columns).stages, *_build_mllib_stages(weights)]
    )


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score`` (the fraud probability, never null) and ``traits`` to a batch or streaming DataFrame."""
    score = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    intermediate_cols = (
        "terms",
        "slots",
        "features",
        "rawPrediction",
        "probability",
        "prediction",
    )
    return model.transform(df).withColumn("score", score).drop(*intermediate_cols)


def get_slot_weights(model: PipelineModel) -> dict[int, float]:
    """Return the log-odds coefficient of each frequent slot."""
    *_, slicer, lr_model = model.stages
    return dict(zip(slicer.getIndices(), lr_model.coefficients.toArray().tolist()))


def _build_mllib_stages(weights: Weights) -> list[Transformer]:
    """Wrap the weights in MLlib stages that can be saved. The regression model's constructor is JVM-only."""
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"scorecard_{uuid4().hex[:12]}",
        Vectors.dense(weights.values),
        weights.intercept,
    )
    slicer = VectorSlicer(
        inputCol="slots", outputCol="features", indices=weights.slots.tolist()
    )
    return [slicer, LogisticRegressionModel._from_java(java_model)]
