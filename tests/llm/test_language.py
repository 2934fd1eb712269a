"""Tests for language identification, evaluated by held-out accuracy."""

from dataclasses import replace
from math import log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    generate_words,
    with_clashing_columns,
)


def generate_labelled_documents(
    seed: int, n_rows: int, length_range: range
) -> list[tuple]:
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), (8, 1, 1), k=n_rows)
    return [
        (doc_id, " ".join(generate_words(rng, rng.choice(length_range), lang)), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(None, None, "west"), (-1, "123", "west"), (-2, "no label", None)]
    return with_clashing_columns(
        documents(
            spark, generate_labelled_documents(1, 1500, range(5, 80)) + invalid_rows
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_rows_per_language=200)


def test_identifies_held_out_texts_including_short_ones(model):
    assert model.languages == ("east", "north", "south")
    for length_range, min_accuracy in ((range(10, 50), 1.0), (range(1, 3), 0.95)):
        assert (
            np.mean(
                [
                    model.identify(text)[0] == lang
                    for _, text, lang in generate_labelled_documents(
                        2, 500, length_range
                    )
                ]
            )
            >= min_accuracy
        )


def test_prediction_uses_full_text(model):
    rng = Random(3)
    assert (
        model.identify(
            " ".join(generate_words(rng, 3) + generate_words(rng, 100_000, "south"))
        )[0]
        == "south"
    )


def test_temperature_scaling_reduces_log_loss_with_noisy_labels(spark):
    def generate_noisy_rows(seed: int) -> list[tuple]:
        rng = Random(seed)
        rows = generate_labelled_documents(seed, 2000, range(5, 40))
        return [
            (doc_id, text, rng.choice(list(SYLLABLES)) if rng.random() < 0.4 else lang)
            for doc_id, text, lang in rows
        ]

    def compute_log_loss(model) -> float:
        predictions = [
            (model.identify(text), lang) for _, text, lang in generate_noisy_rows(5)
        ]
        return -np.mean(
            [
                log(score if predicted == lang else 1 - score)
                for (predicted, score), lang in predictions
            ]
        )

    calibrated_model = train_language_model(documents(spark, generate_noisy_rows(4)))
    assert compute_log_loss(calibrated_model) < compute_log_loss(
        replace(calibrated_model, temperature=1.0)
    )


def test_l1_penalty_gives_sparse_weights_and_training_is_partition_invariant(
    training, model
):
    sparse_model = train_language_model(training, max_rows_per_language=200, l1=0.3)
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )
    retrained_model = train_language_model(
        training.repartition(7), max_rows_per_language=200
    )
    assert (
        np.allclose(retrained_model.weights, model.weights)
        and retrained_model.temperature == model.temperature
    )


def test_handles_edge_case_texts_and_clashing_columns(spark, model):
    docs = with_clashing_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS))
    ).withColumn("score", F.lit("mine"))
    predictions_df = identify_languages(docs, model)
    for row in predictions_df.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0
    assert_clashing_columns_preserved(predictions_df)
    filtered_df = filter_by_language_confidence(docs, model, min_confidence=0)
    assert (
        filtered_df.dtypes == docs.dtypes
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert {row.doc_id for row in filtered_df.collect()} == {3, 5, 6, 7, 8, 9}


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([(1, "one text", "only")], ("only", 1.0))],
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    model = train_language_model(documents(spark, rows))
    assert model.identify("anything") == expected
    assert identify_languages(documents(spark, []), model).collect() == []
    assert [
        row.doc_id
        for row in filter_by_language_confidence(
            documents(spark, [(1, "words"), (2, "1 2")]), model
        ).collect()
    ] == [1]
