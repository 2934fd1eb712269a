"""Tests for the hidden Markov language model against path enumeration and reference token counts."""

from collections import Counter
from itertools import pairwise, product
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.llm import markov
from cardsift.llm.arrays import lengths_to_offsets
from cardsift.llm.likelihood import score_likelihood
from cardsift.llm.markov import HiddenMarkovModel
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_words,
    with_clashing_columns,
    split_words,
)

SEQUENCES = [[0], [2, 1, 1, 3, 0], [3, 3], [1, 0, 2, 2, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
BOUNDS = lengths_to_offsets([len(sequence) for sequence in SEQUENCES])


@pytest.fixture(scope="module")
def model() -> HiddenMarkovModel:
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).uniform(0, 50, (1 + 3 + 4, 3))
    )


def compute_path_weights(
    model: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * np.prod([model.transitions[transition] for transition in pairwise(path)])
        * np.prod(model.lifts[sequence, path])
        for path in product(range(3), repeat=len(sequence))
    }


def test_forward_algorithm_sums_over_all_paths(model):
    expected = [
        log10(sum(compute_path_weights(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log_lifts(SYMBOLS, BOUNDS) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("stretch", [1, 2, 3, 256])
def test_expected_counts_match_path_enumeration_for_any_chunk_size(
    monkeypatch, model, stretch
):
    monkeypatch.setattr(markov, "_STRETCH", stretch)
    monkeypatch.setattr(markov, "_STRETCHES_AT_ONCE", 3)
    weights = np.array([1, 2, 1, 5])
    expected = np.zeros(model.counts_shape)
    for sequence, weight in zip(SEQUENCES, weights):
        likelihoods = compute_path_weights(model, sequence)
        for path, likelihood in likelihoods.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                (row_indices, path + path),
                weight * likelihood / sum(likelihoods.values()),
            )
    assert model.expected_counts(SYMBOLS, BOUNDS, weights) == pytest.approx(
        expected, abs=1e-4
    )


def test_expected_counts_include_every_symbol_of_long_sequence(model):
    symbols = np.random.default_rng(1).integers(0, 4, 300_001)
    counts = model.expected_counts(symbols, np.array([0, len(symbols)]), np.array([1]))
    assert counts[4:].sum(axis=1) == pytest.approx(np.bincount(symbols), rel=1e-4)


def test_single_informative_symbol_determines_state_across_long_sequence():
    transitions = np.array([[1 - 1e-12, 1e-12], [1e-12, 1 - 1e-12]])
    sticky_model = HiddenMarkovModel(
        np.array([0.5, 0.5]), transitions, np.array([[1.0, 1.0], [1e-6, 2.0]])
    )
    symbols = np.zeros(5000, np.uint16)
    symbols[2500] = 1
    counts = sticky_model.expected_counts(
        symbols, np.array([0, len(symbols)]), np.array([1])
    )
    assert counts == pytest.approx(
        np.array([[0, 1], [0, 0], [0, 4999], [0, 4999], [0, 1]]), abs=0.05
    )


def build_corpus() -> list[tuple]:
    rng = Random(1)
    texts = [
        " ".join(generate_words(rng, rng.randrange(150), rng.choice(list(SYLLABLES))))
        for _ in range(600)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                texts[1].upper(),
                " ".join(generate_words(rng, 20_000)),
            ]
        )
    )
    return [*rows, *[rows[1]] * 100, (None, "no id")]


def test_counts_and_base_scores_are_exact_and_model_beats_baseline_on_held_out_texts(
    spark,
):
    rows = build_corpus()
    tokenized_docs = [[*split_words(text, lower=True), None] for _, text in rows]
    training_mask = [bool(doc_id and doc_id % 10) for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_training in zip(tokenized_docs, training_mask)
        if is_training
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_training,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        + (sum(log10((counts[t] + 0.1) / smoothed_total) for t in tokens),)
        for (doc_id, _), tokens, is_training in zip(rows, tokenized_docs, training_mask)
    ]
    scores = score_likelihood(
        with_clashing_columns(documents(spark, rows)),
        F.col("doc_id") % 10 != 0,
        bucket_bytes=30_000,
    )
    assert_same_rows(collect_rows(scores.drop("score")), expected)
    gain_per_token = scores.filter("NOT is_training").agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    )
    assert gain_per_token.first()[0] > 0.3


def test_text_probabilities_sum_to_one(spark):
    training_texts = ["", "", "", "", "", "", "", "", "a", "b a"] * 20
    texts = [
        " ".join(words)
        for length in range(7)
        for words in product(("a", "b", "unseen"), repeat=length)
    ]
    docs = documents(spark, enumerate(training_texts + texts))
    scores = score_likelihood(docs, F.col("doc_id") < len(training_texts), n_passes=2)
    assert (
        0.999
        < scores.filter("NOT is_training")
        .agg(F.sum(F.pow(F.lit(10), "score")))
        .first()[0]
        < 1 + 1e-6
    )


@pytest.mark.parametrize("rows", [[], [(1, "never trained on"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    scores = score_likelihood(documents(spark, rows), F.lit(False), n_passes=1)
    expected = [
        (doc_id, False, len(split_words(text)) + 1, 0, 0, 0.0, 0.0)
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(scores), expected)
