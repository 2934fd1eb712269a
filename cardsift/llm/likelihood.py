"""Document scoring with a hidden Markov language model trained on the corpus itself.

A state emits a *symbol*, and a symbol emits one of its words in proportion to their counts. Frequent words are hashed
to mostly unique symbols; rare words share a symbol by suffix. The exact word counts, which grow with the corpus,
therefore stay distributed across the cluster, while the parameters trained by Baum-Welch have a fixed size. Texts are
encoded as symbols once, at two bytes per word, and each training pass reads only those symbols, without a shuffle.
"""

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import (
    PARTIAL_SUMS_SCHEMA,
    count_per_segment,
    from_binary,
    to_partial_sums,
    to_binary,
    total,
    use_small_batches,
)
from cardsift.llm.columns import repeat_rows, sanitized_text
from cardsift.llm.markov import HiddenMarkovModel
from cardsift.llm.tallies import BUCKET_BYTES, Buckets, ExactTally
from cardsift.llm.words import LOWER_CASE_TABLE, Words
from cardsift.session import written

N_STATES = 8
N_PASSES = 6
PSEUDO_COUNT = 0.1

_UNKNOWN, _END = 0, 1
_N_WORD_SYMBOLS = 1 << 14
_N_ENDING_SYMBOLS = 1 << 12
_N_SYMBOLS = 2 + _N_WORD_SYMBOLS + _N_ENDING_SYMBOLS
_ENDING_BYTES = 3
# A frequent word occurs at least _FREQUENT_COUNT times and at least once per _FREQUENT_DOCUMENTS training documents.
_FREQUENT_COUNT, _FREQUENT_DOCUMENTS = 10, 200

_ENCODED_SCHEMA = """doc_id long, is_training boolean, copies long, n_tokens long, n_known long,
    log_counts double, log_smoothed double, n_types double, symbols binary"""


def score_likelihood(
    docs: DataFrame,
    is_training: Column | None = None,
    n_states: int = N_STATES,
    n_passes: int = N_PASSES,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Train on the rows of ``docs`` that match ``is_training`` (all rows by default), then score every row.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-sequence (EOS) token is appended; null or
    blank text has only the EOS token. Let c be a token's training count, N the total number of training tokens and V
    the vocabulary size. Each output row has ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (c > 0),
    ``train_tokens`` (N) and two log10 probabilities:

    - ``base_score``, from a unigram model that gives each token the probability (c + 0.1) / (N + 0.1 (V + 1));
    - ``score``, from the hidden Markov model. Unknown tokens get the same probability, so the scores are comparable.

    If there are no training rows, every token is unknown and both scores are 0.
    """
    if n_states < 1 or n_passes < 1:
        raise ValueError("The model needs at least one state and one pass")
    use_small_batches(docs.sparkSession)
    is_training = (
        F.lit(True) if is_training is None else F.coalesce(is_training, F.lit(False))
    )
    rows = docs.select(
        F.col("doc_id").cast("long"), is_training, sanitized_text()
    ).toDF("doc_id", "is_training", "text")
    buckets = Buckets.of(rows, bucket_bytes)
    encoded = written(
        buckets.apply(
            _encode,
            _ENCODED_SCHEMA,
            buckets.ask(ExactTally, lambda bucket: _tokenize_bucket(bucket)[1]),
        )
    )

    train_df = encoded.filter("is_training")
    sums = train_df.agg(
        *(F.sum(F.col(name) * F.col("copies")) for name in ("n_tokens", "n_types"))
    ).first()
    n_tokens, vocab_size = (round(value or 0) for value in sums)
    model = HiddenMarkovModel.untrained(n_states, _N_SYMBOLS, seed)
    for _ in range(n_passes):
        model = baum_welch_pass(model, train_df)

    @F.arrow_udf("double")
    def log_lift(symbols: pa.Array) -> pa.Array:
        return pa.array(model.log_lifts(*from_binary(symbols, np.uint16)))

    smoothed_total = n_tokens + PSEUDO_COUNT * (vocab_size + 1)
    unknown_prob = PSEUDO_COUNT / smoothed_total
    prob_per_count = (1 - unknown_prob) / n_tokens if n_tokens else 1
    n_known = F.col("n_known")
    n_unknown = F.col("n_tokens") - F.col("n_known")
    unigram_log_prob = (
        F.col("log_counts")
        + n_known * log10(prob_per_count)
        + n_unknown * log10(unknown_prob)
    )
    scored = encoded.select(
        *("doc_id", "is_training", "n_tokens", "n_known", "copies"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_smoothed") - F.col("n_tokens") * log10(smoothed_total)).alias(
            "base_score"
        ),
        (unigram_log_prob + log_lift("symbols")).alias("score"),
    )
    return repeat_rows(scored, "copies")


def baum_welch_pass(
    model: HiddenMarkovModel, sequences: DataFrame
) -> HiddenMarkovModel:
    """Re-estimate the model from ``sequences``: rows of packed 16-bit ``symbols``, weighted by ``copies``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.counts_shape)
        for batch in batches:
            counts += model.expected_counts(
                *from_binary(batch["symbols"], np.uint16), batch["copies"].to_numpy()
            )
        yield to_partial_sums(counts)

    partial_sums = sequences.select("symbols", "copies").mapInArrow(
        count_partition, PARTIAL_SUMS_SCHEMA
    )
    return HiddenMarkovModel.from_counts(total(partial_sums, model.counts_shape))


def _tokenize_bucket(bucket: pa.Table) -> tuple[Words, ExactTally]:
    """Return a bucket's words and their counts, including a trailing EOS token. Only training rows are counted."""
    words = Words.of(bucket["text"], LOWER_CASE_TABLE)
    weights = bucket["copies"].to_numpy() * bucket["is_training"].to_numpy()
    keys = np.column_stack(
        [np.append(words.hashes(seed), np.uint64(0)) for seed in (0, 1)]
    )
    return words, ExactTally.of(
        keys, np.append(np.repeat(weights, words.counts), weights.sum())
    )


def _encode(bucket: pa.Table, counts: np.ndarray) -> dict:
    """Encode each text as symbols and compute the sums over its tokens that depend only on the corpus ``counts``."""
    words, vocab = _tokenize_bucket(bucket)
    eos_index = vocab.places[-1]
    token_positions = np.zeros(len(counts), np.int64)
    token_positions[vocab.places] = np.arange(len(vocab.places))
    starts, ends = (
        np.append(boundaries, 0)[token_positions]
        for boundaries in (words.starts, words.ends)
    )
    suffix_symbols = (
        words.span_hashes(np.maximum(starts, ends - _ENDING_BYTES), ends)
        % _N_ENDING_SYMBOLS
    )
    is_frequent = counts >= max(
        _FREQUENT_COUNT, counts[eos_index] / _FREQUENT_DOCUMENTS
    )
    word_symbols = _N_ENDING_SYMBOLS + vocab.keys[:, 0] % _N_WORD_SYMBOLS
    symbols = 2 + np.where(is_frequent, word_symbols, suffix_symbols).astype(np.uint16)
    symbols[eos_index] = _END
    symbols[counts == 0] = _UNKNOWN

    token_ids = np.insert(vocab.places[:-1], words.bounds[1:], eos_index)
    offsets = words.bounds + np.arange(len(words.bounds))
    clipped_counts = np.maximum(counts, 1)
    # Summing 1 / count over the training tokens gives the vocabulary size.
    terms = {
        "log_counts": np.log10(clipped_counts),
        "log_smoothed": np.log10(counts + PSEUDO_COUNT),
        "n_types": 1 / clipped_counts,
    }
    return {
        **{name: bucket[name] for name in ("doc_id", "is_training", "copies")},
        **{
            name: np.add.reduceat(term[token_ids], offsets[:-1])
            for name, term in terms.items()
        },
        "n_tokens": np.diff(offsets),
        "n_known": count_per_segment((counts > 0)[token_ids], offsets),
        "symbols": to_binary(symbols[token_ids], offsets),
    }
