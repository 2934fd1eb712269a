"""Tests for word hashing and corpus-wide counting across buckets and shards."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardsift.llm import tallies
from cardsift.llm.tallies import Buckets, ExactTally, SketchTally
from cardsift.llm.words import PRESERVE_CASE_TABLE, Words
from tests.llm.corpora import documents, generate_words


def test_word_hashes_are_position_independent_and_sensitive_to_every_byte():
    words = [
        f"{'a' * prefix_len}{marker}{'a' * suffix_len}"
        for prefix_len in range(20)
        for suffix_len in range(20)
        for marker in "b\x00"
    ]
    words += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes = (
        Words.of(
            pa.array([" ".join(words), "\t\n".join(reversed(words))]),
            PRESERVE_CASE_TABLE,
        )
        .hashes()
        .tolist()
    )
    assert hashes == hashes[::-1] and len(set(hashes)) == len(words)


@pytest.mark.parametrize("fan_out", [tallies.MAX_FAN_OUT, 3])
def test_buckets_receive_exact_global_counts_at_any_tree_depth(
    spark, monkeypatch, fan_out
):
    def count_words(bucket: pa.Table) -> ExactTally:
        words = Words.of(bucket["text"], PRESERVE_CASE_TABLE)
        return ExactTally.of(
            np.column_stack([words.hashes(0), words.hashes(1)]),
            bucket["copies"].to_numpy(),
        )

    def attach_counts(bucket: pa.Table, global_counts: np.ndarray) -> dict:
        return {"text": bucket["text"], "n": global_counts[count_words(bucket).places]}

    monkeypatch.setattr(tallies, "MAX_FAN_OUT", fan_out)
    words = generate_words(Random(1), 3000)
    buckets = Buckets.of(documents(spark, enumerate(words)), bucket_bytes=5000)
    actual = buckets.apply(
        attach_counts, "text string, n long", buckets.ask(ExactTally, count_words)
    ).collect()
    assert (
        len(actual) == len(words) and set(map(tuple, actual)) == Counter(words).items()
    )


def test_merged_sketch_never_underestimates_and_has_low_false_positive_rate():
    distinct_keys = (
        np.random.default_rng(0).choice(2**32, 200_000, replace=False).astype(np.uint32)
    )
    keys = np.concatenate([distinct_keys, distinct_keys[:5000], distinct_keys[:100]])
    estimates = SketchTally.answer(keys, np.ones(len(keys), np.uint8))
    assert (estimates[:100] >= 2).all() and (estimates[:5000] >= 1).all()
    assert (estimates[5000:200_000] > 0).mean() < 0.02


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'the same text' AS text"
    )
    bucket_sizes = (
        Buckets.of(docs, 50_000)
        .rows.groupBy("bucket")
        .agg(F.count("*"), F.sum("copies"))
        .collect()
    )
    assert sum(row[2] for row in bucket_sizes) == 30_000
    assert max(row[1] for row in bucket_sizes) < 1.3 * 20_000 / len(bucket_sizes)
