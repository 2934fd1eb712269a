"""A small convolutional text classifier (Kim, 2014) in NumPy.

Each word maps to several hashed features: two full-word hashes, so a single collision does not conflate two words, and
prefix hashes, which generalise to unseen forms of a known word. Its embedding has a static part, the log-odds shift
(*evidence*) of each feature, and a trainable part, which is summed over the features. Filters of several widths are
convolved over the embeddings. K-max pooling keeps each filter's top activations rather than just one, which
distinguishes a text with repeated matches from a long text with a single spurious match.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.arrays import find_runs
from cardsift.llm.words import Words, build_byte_table

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
POOLED_MAXIMA = 4
MAX_LOGIT = 30.0

_HASH_BUCKET_BITS = 20
_STEM_BYTES = (5, 7)
_N_EVIDENCE_CHANNELS = 2 + len(_STEM_BYTES)
_EMBEDDING_DIM = 4
_N_CHANNELS = _N_EVIDENCE_CHANNELS + _EMBEDDING_DIM
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_N_FILTERS = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
# All filters are padded to the maximum width; this mask selects the non-padding weights.
_FILTER_MASK = (
    np.repeat(np.arange(_MAX_FILTER_WIDTH), _N_CHANNELS)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_WORD_BYTE_TABLE = build_byte_table(lambda byte: byte.isalnum() or not byte.isascii())

# Smooth each bucket's evidence with this many pseudo-documents at the overall positive rate.
_PRIOR_DOCUMENTS = 8.0
_N_STEPS, _BATCH_SIZE = 800, 16
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.05
_WEIGHT_DECAY = 0.001


def hash_words(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return a matrix of hash buckets for each text, with one row per word.

    Text is lowercased and tokenised on ASCII whitespace and punctuation.
    """
    words = Words.of(pc.utf8_lower(texts), _WORD_BYTE_TABLE)
    word_hashes = words.hashes()
    stem_hashes = (
        words.span_hashes(words.starts, np.minimum(words.ends, words.starts + n), n)
        for n in _STEM_BYTES
    )
    buckets = np.column_stack(
        [
            h.astype(np.int32)
            for h in (word_hashes, word_hashes >> np.uint64(32), *stem_hashes)
        ]
    )
    buckets &= (1 << _HASH_BUCKET_BITS) - 1
    return [buckets[start:stop] for start, stop in pairwise(words.bounds.tolist())]


@dataclass(frozen=True)
class TextCNN:
    """Text CNN with per-bucket ``evidence`` and ``embeddings``, ``filters``, ``biases`` and an ``output`` layer."""

    evidence: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    def logit(self, words: np.ndarray) -> float:
        """Return the logit for one text's :func:`hash_words` output, or ``-MAX_LOGIT`` if it has no words."""
        if not len(words):
            return -MAX_LOGIT
        activations = self.filters @ self.patches(words, self.evidence.take(words)).T
        top_k = np.sort(np.partition(activations, -POOLED_MAXIMA)[:, -POOLED_MAXIMA:])
        return float(
            np.clip(self.output @ self.pooled(top_k, len(words)), -MAX_LOGIT, MAX_LOGIT)
        )

    def patches(self, words: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        """Concatenate the embeddings in each sliding window. Zero padding gives short texts enough windows to pool."""
        n_positions = len(words) + POOLED_MAXIMA - 1
        channels = np.zeros(
            (n_positions + _MAX_FILTER_WIDTH - 1, _N_CHANNELS), np.float32
        )
        channels[: len(words), :_N_EVIDENCE_CHANNELS] = evidence
        channels[: len(words), _N_EVIDENCE_CHANNELS:] = self.embeddings.take(
            words.T, axis=0
        ).sum(axis=0)
        return np.hstack(
            [
                channels[shift : shift + n_positions]
                for shift in range(_MAX_FILTER_WIDTH)
            ]
        )

    def pooled(self, top_k: np.ndarray, n_words: int) -> np.ndarray:
        """Build the output layer's features: the top-k activations after ReLU, the log word count and an intercept."""
        return np.append(
            np.maximum(top_k + self.biases[:, None], 0), (np.log10(n_words), 1)
        )

    def gradients(
        self, words: np.ndarray, evidence: np.ndarray, label: int
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the log-loss gradients for filters, biases and output, then the embedding buckets and gradients."""
        patches = self.patches(words, evidence)
        activations = self.filters @ patches.T
        filter_indices = np.arange(_N_FILTERS)[:, None]
        positions = np.argpartition(activations, -POOLED_MAXIMA)[:, -POOLED_MAXIMA:]
        positions = positions[
            filter_indices, np.argsort(activations[filter_indices, positions])
        ]
        pooled = self.pooled(activations[filter_indices, positions], len(words))

        error = 0.5 + 0.5 * np.tanh(self.output @ pooled / 2) - label
        top_k_grads = (error * self.output * (pooled > 0))[:-2].reshape(positions.shape)
        filter_grads = (
            np.einsum("fk,fkc->fc", top_k_grads, patches[positions]) * _FILTER_MASK
        )
        embedding_filters = self.filters.reshape(
            _N_FILTERS, 1, _MAX_FILTER_WIDTH, _N_CHANNELS
        )[..., _N_EVIDENCE_CHANNELS:]
        word_grads = top_k_grads[..., None, None] * embedding_filters
        word_indices = positions[..., None] + np.arange(_MAX_FILTER_WIDTH)
        is_word = word_indices < len(words)
        return (
            [filter_grads, top_k_grads.sum(axis=1), error * pooled],
            words[word_indices[is_word]],
            word_grads[is_word],
        )


def train_network(
    texts: Sequence[np.ndarray], labels: Sequence[int], seed: int = 0
) -> TextCNN:
    """Train a network on :func:`hash_words` output and 0/1 labels. Given a single class, it predicts that class."""
    examples = [(words, label) for words, label in zip(texts, labels) if len(words)]
    positive_rate = (sum(label for _, label in examples) + 0.1) / (len(examples) + 1)
    doc_counts = np.zeros((2, 1 << _HASH_BUCKET_BITS), np.float32)
    for words, label in examples:
        doc_counts[label, find_runs(np.sort(words, axis=None))[0]] += 1

    rng = np.random.default_rng(seed)
    network = TextCNN(
        _log_odds_shift(*doc_counts, positive_rate),
        rng.standard_normal((1 << _HASH_BUCKET_BITS, _EMBEDDING_DIM), np.float32) / 100,
        (rng.normal(0.05, 0.15, _FILTER_MASK.shape) * _FILTER_MASK).astype(np.float32),
        np.zeros(_N_FILTERS),
        np.append(
            np.zeros(_N_FILTERS * POOLED_MAXIMA + 1),
            np.log(positive_rate / (1 - positive_rate)),
        ),
    )
    if len({label for _, label in examples}) < 2:
        return network

    optimisers = [
        _Adam(weights) for weights in (network.filters, network.biases, network.output)
    ]
    batches = np.resize(rng.permutation(len(examples)), (_N_STEPS, _BATCH_SIZE))
    for step, batch in enumerate(batches):
        lr_scale, dense_grads = 1 - step / _N_STEPS, []
        for words, label in (examples[index] for index in batch):
            # Use leave-one-out counts to prevent target leakage through rare words.
            n_negative = doc_counts[0].take(words) - (1 - label)
            n_positive = doc_counts[1].take(words) - label
            gradients, buckets, word_grads = network.gradients(
                words, _log_odds_shift(n_negative, n_positive, positive_rate), label
            )
            np.subtract.at(
                network.embeddings,
                buckets,
                (lr_scale * _EMBEDDING_RATE * word_grads[:, None]).astype(np.float32),
            )
            dense_grads.append(gradients)
        for optimiser, gradients in zip(optimisers, zip(*dense_grads)):
            optimiser.step(np.mean(gradients, axis=0), lr_scale * _LEARNING_RATE)
        # Longer texts have higher maxima by chance alone, so constrain the length weight to be non-positive.
        network.output[-2] = min(network.output[-2], 0)
    return network


def _log_odds_shift(
    n_negative: np.ndarray, n_positive: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return the smoothed log odds relative to the prior, given negative and positive document counts."""
    return np.log(
        (1 + n_positive / (_PRIOR_DOCUMENTS * positive_rate))
        / (1 + n_negative / (_PRIOR_DOCUMENTS * (1 - positive_rate)))
    )


class _Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a weight array in place."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self._mean = 0.0
        self._square = 0.0
        self._n_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient = gradient + _WEIGHT_DECAY * self._weights
        self._n_steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        denominator = np.sqrt(self._square / (1 - 0.999**self._n_steps)) + 1e-8
        self._weights -= (
            learning_rate * self._mean / (1 - 0.9**self._n_steps) / denominator
        )
