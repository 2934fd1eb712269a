"""Tests for model fitting on packed case blocks, compared with MLlib's logistic regression. All data is synthetic."""

from math import inf

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import functions as F

from cardsift.errors import SourceError
from cardsift.models import fitting, scorecard
from cardsift.models.case_blocks import score_blocks, build_case_blocks
from cardsift.models.descent import minimize_lbfgs
from cardsift.models.fitting import Past, fit_weights, count_cases_by_period
from tests.builders import values


def payments(spark, n_rows: int):
    return spark.range(n_rows, numPartitions=3).selectExpr(
        "id AS transactionid",
        "if(id % 50 = 0, NULL, id * 977) AS transactiondt",
        "if(id % 25 = 0, NULL, id % 300) AS transactionamt",
        "if(id % 10 = 0, NULL, if(id % 2 = 0, id % 7, id)) AS card2",
        "smallint(pmod(hash(id), 100) < if(id % 14 = 4, 40, 3)) AS isfraud",
    )


def test_training_windows_share_data_passes_and_match_mllib_weights(spark, monkeypatch):
    cases = payments(spark, 6000)
    period = F.expr("int(transactionid % 3)")
    loss_sums = fitting._loss_sums
    models_per_pass = []

    def loss_sums_spy(training_blocks, models):
        models_per_pass.append(len(models))
        return loss_sums(training_blocks, models)

    monkeypatch.setattr(fitting, "_loss_sums", loss_sums_spy)
    blocks = build_case_blocks(cases, period)
    training_windows = [
        Past.before(cutoff, count_cases_by_period(blocks)) for cutoff in (1, 3)
    ]
    models = fit_weights(blocks, training_windows)
    assert models_per_pass[0] == 2 and models_per_pass == sorted(
        models_per_pass, reverse=True
    )

    for window in training_windows:
        weights = models[window.period]
        encoded = scorecard.build_feature_encoder(cases.columns).transform(
            cases.where(period < window.period)
        )
        counts = (
            encoded.select(F.explode(F.unwrap_udt("slots")["indices"]).alias("slot"))
            .groupBy("slot")
            .count()
        )
        assert list(weights.slots) == values(counts.where("count >= 30"), "slot")
        sliced = VectorSlicer(
            inputCol="slots", outputCol="features", indices=weights.slots.tolist()
        ).transform(encoded)
        mllib_model = LogisticRegression(
            labelCol="isfraud", regParam=1500 / window.n_cases, tol=1e-4, maxIter=50
        ).fit(sliced)
        assert weights.values == pytest.approx(
            mllib_model.coefficients.toArray(), abs=1e-9
        )
        assert weights.intercept == pytest.approx(mllib_model.intercept, abs=1e-9)


def test_blocks_use_at_most_two_bytes_per_feature_value_and_match_saved_model_scores(
    spark, tmp_path
):
    cases = payments(spark, 15_000)
    blocks = build_case_blocks(cases, F.lit(0), "transactionid")
    scorecard.train(cases).save(str(tmp_path / "model"))
    expected = scorecard.with_score(
        PipelineModel.load(str(tmp_path / "model")), cases
    ).toPandas()
    assert (
        blocks.agg(F.sum(F.length("codes"))).first()[0]
        <= 2 * expected.traits.map(len).sum()
    )

    actual = score_blocks(
        blocks,
        {0: fit_weights(blocks, [Past.before(1, count_cases_by_period(blocks))])[1]},
    )
    assert dict(actual.collect()) == pytest.approx(
        dict(zip(expected.transactionid, expected.score)), abs=1e-8
    )


@pytest.mark.parametrize(("label", "intercept"), [(0, -inf), (1, inf)])
def test_single_class_training_data_yields_constant_model(spark, label, intercept):
    cases = payments(spark, 100).withColumn("isfraud", F.lit(label))
    model = scorecard.train(cases)
    assert model.stages[-1].intercept == intercept
    assert set(values(scorecard.with_score(model, cases), "score")) == {label}


def test_training_on_empty_input_raises(spark):
    with pytest.raises(SourceError, match="no cases"):
        scorecard.train(payments(spark, 0))


@pytest.mark.parametrize("distance", [0.01, 1, 100])
def test_lbfgs_converges_regardless_of_distance_to_minimum(distance):
    optimum = distance * np.array([1.0, -2.0, 0.5])
    curvature = np.array([1.0, 30.0, 0.2])
    optimizer = minimize_lbfgs(np.zeros(3), tolerance=1e-9, max_steps=50)
    point = next(optimizer)
    with pytest.raises(StopIteration) as exc_info:
        while True:
            point = optimizer.send(
                (curvature @ (point - optimum) ** 2 / 2, curvature * (point - optimum))
            )
    assert exc_info.value.value == pytest.approx(optimum, abs=1e-6)


def test_training_does_not_slice_per_row_vectors(spark, monkeypatch):
    monkeypatch.setattr(
        VectorSlicer,
        "transform",
        lambda *_: pytest.fail("Training sliced a vector per case"),
    )
    assert (
        max(scorecard.get_slot_weights(scorecard.train(payments(spark, 500))).values())
        > 0
    )
