"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are trained with follow-the-regularised-leader
(FTRL) and elastic-net penalties (McMahan et al., 2013), which yields a sparse model. Tasks train in parallel on
partitions of a sample, and their states are averaged after each pass. The probabilities are then calibrated by
temperature scaling on held-out documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import (
    PARTIAL_SUMS_SCHEMA,
    to_partial_sums,
    find_runs,
    total,
    use_small_batches,
)
from cardsift.llm.columns import AliasedTable, deterministic_uniform, sanitized_text
from cardsift.llm.words import build_byte_table
from cardsift.session import checkpointed

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_ROWS_PER_LANGUAGE = 4000
MIN_CONFIDENCE = 0.5

_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTER_BYTE_TABLE = build_byte_table(lambda byte: byte.isalpha() or not byte.isascii())

_N_PASSES = 3
_BYTES_PER_LEARNER = 2 << 20
_LEARNING_RATE, _RATE_SMOOTHING = 1.0, 0.1
_EXCERPT_CHARACTERS = (4, 60)
# Hold out this fraction of each language for temperature scaling, provided it has enough documents.
_CALIBRATION_SHARE = 0.1
_MIN_ROWS_TO_CALIBRATE = 20
_TEMPERATURES = np.geomspace(1 / 16, 16, 81)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over hashed n-grams of up to ``max_order`` characters, with one ``weights`` column per language.

    ``priors`` are added to the temperature-scaled logits to correct for the downsampling of common languages.
    """

    languages: tuple[str, ...]
    max_order: int
    idf: np.ndarray
    weights: np.ndarray
    priors: np.ndarray | float = 0.0
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of a text and their L2-normalised sublinear TF-IDF values."""
        ngrams, offsets = find_runs(np.sort(_hash_ngrams(text, self.max_order)))
        ngrams = ngrams.astype(np.intp)
        values = (1 + np.log(offsets[1:] - offsets[:-1], dtype=np.float32)) * self.idf[
            ngrams
        ]
        return ngrams, values / np.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        ngrams, values = self.features(text)
        return (values @ self.weights.take(ngrams, axis=0)).astype(np.float64)

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature + self.priors)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame,
    max_rows_per_language: int = MAX_ROWS_PER_LANGUAGE,
    max_order: int = 4,
    l1: float = 0.01,
    l2: float = 0.01,
) -> LanguageModel:
    """Train a model on the documents with a non-null ``lang`` and at least one letter in ``text``.

    The weights are fitted on a sample of about ``max_rows_per_language`` full documents per language to limit class
    imbalance. ``l1`` and ``l2`` are the regularisation strengths. If no document qualifies, the model has no
    languages. Raises ``ValueError`` if ``lang`` has more than ``MAX_LANGUAGES`` values, which suggests bad labels.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.select(
        sanitized_text(),
        F.col("lang").cast("string"),
        deterministic_uniform("doc_id", "text"),
    )
    rows = rows.toDF("text", "lang", "draw").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    stats = rows.groupBy("lang").agg(
        F.count("*").alias("n_rows"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    stats = stats.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    languages = tuple(stat.lang for stat in stats)
    idf = (
        np.log(
            (1 + sum(stat.n_rows for stat in stats))
            / (1 + _document_frequencies(rows, max_order))
        )
        + 1
    )
    model = LanguageModel(
        languages,
        max_order,
        idf.astype(np.float32),
        np.zeros((_N_FEATURES, len(stats)), np.float32),
    )
    if len(languages) < 2:
        return model

    holdout_rates = [
        _CALIBRATION_SHARE * (stat.n_rows >= _MIN_ROWS_TO_CALIBRATE) for stat in stats
    ]
    sample_rates = [
        min(max_rows_per_language / stat.n_rows, 1 - rate)
        for stat, rate in zip(stats, holdout_rates)
    ]
    rows = rows.withColumn(
        "label",
        (F.array_position(F.lit(list(languages)), F.col("lang")) - 1).cast("int"),
    )
    sample = rows.filter(F.col("draw") < F.get(F.lit(sample_rates), "label"))
    n_partitions = ceil(
        sum(rate * stat.n_bytes for rate, stat in zip(sample_rates, stats))
        / _BYTES_PER_LEARNER
    )
    model = replace(
        model,
        weights=_fit_weights(model, sample, n_partitions, l1, l2),
        priors=-np.log(sample_rates),
    )
    holdout = rows.filter(F.col("draw") >= 1 - F.get(F.lit(holdout_rates), "label"))
    return replace(model, temperature=_fit_temperature(model, holdout))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, predicted from the full ``text`` only. Needs no shuffle.

    Text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def identify_language(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [model.identify(text) for text in texts.to_pylist()], result_type
        )

    aliased = AliasedTable(docs, "lang_pred", "score")
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on the result.
    predictions = aliased.rows(
        found=identify_language.asNondeterministic()(sanitized_text())
    )
    return aliased.restored(predictions.select("*", "found.*"))


def filter_by_language_confidence(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents, unchanged, that match one of the model's languages with at least ``min_confidence``.

    A model with no languages cannot classify anything, so it only drops texts that have no letters.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    aliased = AliasedTable(docs)
    scored = identify_languages(aliased.rows(text=F.col("text")), model)
    return aliased.restored(
        scored.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_confidence)
        )
    )


def _hash_ngrams(text: str, max_order: int) -> np.ndarray:
    """Hash every n-gram of the lowercased text, treating ASCII digits and punctuation as spaces."""
    normalized = f" {text} ".encode().translate(_LETTER_BYTE_TABLE).decode().lower()
    code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
    hashes_by_order = [code_points * _HASH_FACTOR]
    for order in range(1, max_order):
        hashes_by_order.append(
            (hashes_by_order[-1][:-1] + code_points[order:]) * _HASH_FACTOR
        )
    return np.concatenate(hashes_by_order) >> np.uint32(32 - _FEATURE_BITS)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _iter_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int]]:
    """Yield each full text and a short excerpt of it. Full texts alone are too easy to generalise to short ones."""
    min_length, max_length = _EXCERPT_CHARACTERS
    for batch in batches:
        for text, label, draw in zip(
            *(batch[name].to_pylist() for name in ("text", "label", "draw"))
        ):
            random_bits = int(draw * 2**52)
            length = min_length + random_bits % (max_length - min_length)
            start = random_bits // max_length % max(len(text) - length, 1)
            yield text, label
            yield text[start : start + length], label


def _document_frequencies(docs: DataFrame, max_order: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_N_FEATURES, np.uint32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                # NumPy increments a repeated index only once, so each n-gram counts once per document.
                frequencies[_hash_ngrams(text, max_order).astype(np.intp)] += 1
        if frequencies.any():
            yield to_partial_sums(frequencies)

    return total(
        docs.select("text").mapInArrow(count_partition, PARTIAL_SUMS_SCHEMA),
        _N_FEATURES,
    )


def _fit_weights(
    model: LanguageModel, sample: DataFrame, n_partitions: int, l1: float, l2: float
) -> np.ndarray:
    """Fit the weights with FTRL. The state holds each weight's sums of adjusted (z) and squared (n) gradients."""

    def compute_weights(state: np.ndarray) -> np.ndarray:
        z, n = state[:, 0], state[:, 1]
        return (np.clip(z, -l1, l1) - z) / (
            (_RATE_SMOOTHING + np.sqrt(n)) / _LEARNING_RATE + l2
        )

    def train(
        batches: Iterator[pa.RecordBatch], state: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        state = state.copy()
        for text, label in _iter_training_examples(batches):
            ngrams, values = model.features(text)
            active_state = state.take(ngrams, axis=0)
            weights = compute_weights(active_state)
            residuals = _softmax(values @ weights)
            residuals[label] -= 1
            gradients = np.outer(values, residuals)
            n = active_state[:, 1] + gradients**2
            active_state[:, 0] += (
                gradients
                - (np.sqrt(n) - np.sqrt(active_state[:, 1])) / _LEARNING_RATE * weights
            )
            active_state[:, 1] = n
            state[ngrams] = active_state
        yield to_partial_sums(np.append(state, 1))

    def run_pass(state: np.ndarray) -> np.ndarray:
        sums = total(
            train_df.mapInArrow(
                lambda batches: train(batches, state), PARTIAL_SUMS_SCHEMA
            ),
            state.size + 1,
        )
        return (sums[:-1] / max(sums[-1], 1)).astype(np.float32).reshape(state.shape)

    # Partition and sort by hash so the model does not depend on how the input is partitioned.
    key = F.xxhash64("draw")
    shuffled = sample.select("text", "label", "draw").repartitionById(
        n_partitions, F.pmod(key, n_partitions).cast("int")
    )
    train_df = checkpointed(shuffled.sortWithinPartitions(key, "label"))
    state = np.zeros((_N_FEATURES, 2, len(model.languages)), np.float32)
    for _ in range(_N_PASSES):
        state = run_pass(state)
    return compute_weights(state)


def _fit_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    """Return the temperature that minimises log loss on the holdout set.

    Weak regularisation towards 1 keeps the result stable when every example is classified correctly.
    """

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(_TEMPERATURES))
        for text, label in _iter_training_examples(batches):
            logits = model.logits(text) / _TEMPERATURES[:, None] + model.priors
            losses += np.logaddexp.reduce(logits, axis=1) - logits[:, label]
        yield to_partial_sums(losses)

    losses = total(
        holdout.mapInArrow(compute_losses, PARTIAL_SUMS_SCHEMA), len(_TEMPERATURES)
    )
    return float(_TEMPERATURES[np.argmin(losses + np.log(_TEMPERATURES) ** 2)])
