"""Tests for toxicity classification, evaluated by held-out accuracy. The insults are made-up words."""

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from cardsift.llm.convolution import hash_words
from cardsift.llm.language import LanguageModel
from cardsift.llm.saved_models import load_model, save_model
from cardsift.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_clashing_columns,
)

INSULTS = {
    "north": ("grobnik", "snarfle", "blugwit"),
    "south": ("zopenko", "mamerto", "gaznato"),
}
LABEL_SCHEMA = "doc_id long, toxic int"


def generate_examples(seed: int, n_rows: int) -> list[tuple]:
    rng, rows = Random(seed), []
    for doc_id in range(n_rows):
        language = rng.choice(list(INSULTS))
        is_toxic = rng.random() < 0.15
        words = generate_words(rng, rng.randrange(5, 150), language)
        for insult in rng.choices(INSULTS[language], k=3 * is_toxic):
            words.insert(
                rng.randrange(len(words)), rng.choice([insult, f"{insult.upper()}!"])
            )
        rows.append((doc_id, " ".join(words), language, int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def learned(spark):
    rows = generate_examples(1, 1200)
    labels = [(doc_id, toxic) for doc_id, _, _, toxic in rows[:900]]
    labels = spark.createDataFrame(
        [*labels, *labels[:50], (None, 1), (901, None), (10**6, 1)], LABEL_SCHEMA
    )
    docs = with_clashing_columns(documents(spark, [row[:3] for row in rows]))
    return rows, *train_toxicity_model(docs, labels, max_rows=400)


def test_classifies_unlabelled_documents(learned):
    rows, model, scores = learned
    predictions = {row.doc_id: row for row in scores.collect()}
    assert len(predictions) == len(rows) and model.thresholds.keys() == INSULTS.keys()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id].predicted == label
                    for doc_id, _, _, toxic in rows[900:]
                    if toxic == label
                ]
            )
            >= 0.98
        )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )


def test_scoring_uses_full_text_and_ignores_metadata(spark, learned):
    _, model, _ = learned
    long_text = " ".join(generate_words(Random(2), 50_000))
    toxic_text = f"{long_text} grobnik a snarfle a blugwit a grobnik"
    rows = [
        (1, toxic_text, "north", "a"),
        (None, toxic_text, "south", None),
        (3, long_text),
        *enumerate(EDGE_CASE_TEXTS, start=4),
    ]
    predictions = {
        row.doc_id: row
        for row in score_toxicity(documents(spark, rows), model).collect()
    }
    assert predictions[1].score == predictions[None].score
    assert {doc_id for doc_id, row in predictions.items() if row.predicted} == {1, None}
    assert predictions[4].score == predictions[5].score < 1e-6


def test_thresholds_apply_per_language(spark, learned):
    rows, model, _ = learned
    lenient_model = replace(model, thresholds={**model.thresholds, "south": 100.0})
    scores = score_toxicity(
        documents(spark, [row[:2] for row in rows[:200]]), lenient_model
    )
    assert {row.language for row in scores.filter("predicted = 1").collect()} == {
        "north"
    }


def test_saved_model_reproduces_scores_and_cannot_be_overwritten(
    spark, learned, tmp_path
):
    (rows, model, scores), model_path = learned, str(tmp_path / "model")
    save_model(spark, model, model_path)
    with pytest.raises(AnalysisException):
        save_model(spark, model.language_model, model_path)
    with pytest.raises(ValueError, match="no LanguageModel"):
        load_model(spark, LanguageModel, model_path)

    loaded_model = load_model(spark, ToxicityModel, model_path)
    assert loaded_model.language_model.identify(
        rows[0][1]
    ) == model.language_model.identify(rows[0][1])
    loaded_model_scores = score_toxicity(
        documents(spark, [row[:2] for row in rows]), loaded_model
    )
    assert sorted(loaded_model_scores.collect()) == sorted(scores.collect())


def test_gradients_match_finite_differences(learned):
    network = replace(learned[1].network, output=learned[1].network.output / 10)
    word_hashes = hash_words(
        pa.array(["ther grobnik ing whst snarfle lynd outh stou erly"])
    )[0]
    dense_grads, buckets, word_grads = network.gradients(
        word_hashes, network.evidence[word_hashes], 0
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, buckets, word_grads[:, None])
    for name, gradient in zip(
        ("filters", "biases", "output", "embeddings"), (*dense_grads, embedding_grads)
    ):
        step = np.zeros_like(gradient)
        step.flat[np.abs(gradient).argmax()] = 1e-3
        perturbed_networks = (
            replace(network, **{name: getattr(network, name) + delta})
            for delta in (step, -step)
        )
        losses = [
            np.logaddexp(0, perturbed.logit(word_hashes))
            for perturbed in perturbed_networks
        ]
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_predictions(
    spark, labels, expected
):
    docs = documents(
        spark,
        [(1, "some text", None), (2, "other words", None), (2, "other words", None)],
    )
    _, scores = train_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.predicted for row in scores.collect()] == [expected] * 3


def test_empty_input_returns_no_scores(spark):
    assert (
        train_toxicity_model(
            documents(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        )[1].collect()
        == []
    )
