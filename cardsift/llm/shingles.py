"""Convert documents to sets of word shingles, each ordered by ascending corpus frequency."""

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import lengths_to_offsets, count_per_segment, find_runs
from cardsift.llm.columns import sanitized_text
from cardsift.llm.tallies import Buckets, SketchTally
from cardsift.llm.words import LOWER_CASE_TABLE, Words, window_hashes

_SHINGLE_SETS_SCHEMA = """doc_id long, text_hash long, copies long, n_shingles long,
    digest binary, shared binary, n_shared long, prefix array<long>, list_length double, home long"""


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, bucket_bytes: int
) -> DataFrame:
    """Return each document's ``n_shingles``, plus its shingle set if it could reach the similarity ``threshold``.

    Most documents share too few shingles with the rest of the corpus and are pruned here using a count-min sketch,
    which can give false positives but no false negatives. For the remaining candidates:

    - ``digest`` is a hash of the full set;
    - ``shared`` packs the 64-bit hashes of the ``n_shared`` shingles that may occur in other documents, rarest first;
    - ``prefix`` is the start of ``shared``, long enough to hold the first two shingles in common with any similar set;
    - ``list_length`` estimates the mean document frequency of the prefix shingles;
    - ``home`` is the minimum hash among the shared shingles of median frequency. Near duplicates usually have the same
      value, because their edits are less frequent than the median and boilerplate is more frequent.
    """
    df = docs.select(F.col("doc_id").cast("long"), sanitized_text()).toDF(
        "doc_id", "text"
    )
    buckets = Buckets.of(df.withColumn("text_hash", F.xxhash64("text")), bucket_bytes)

    def build_bucket_sets(bucket: pa.Table, lookup_results: np.ndarray) -> dict:
        hashes, offsets, sketch = _shingles(bucket, width)
        levels = sketch.levels_of(hashes, lookup_results)
        sizes = np.diff(offsets)
        n_shared = count_per_segment(levels > 0, offsets)
        is_candidate = (sizes > 0) & (
            n_shared * threshold.denominator >= sizes * threshold.numerator
        )

        digests, shared, prefixes, list_lengths, blocking_keys = (
            [None] * len(bucket) for _ in range(5)
        )
        for row in np.flatnonzero(is_candidate):
            doc_hashes = hashes[offsets[row] : offsets[row + 1]]
            doc_levels = levels[offsets[row] : offsets[row + 1]]
            order = np.argsort(doc_levels, kind="stable")[
                len(doc_hashes) - n_shared[row] :
            ]
            prefix = order[: n_shared[row] - ceil(threshold * len(doc_hashes)) + 2]
            digests[row], shared[row] = (
                blake2b(doc_hashes, digest_size=16).digest(),
                doc_hashes[order].tobytes(),
            )
            prefixes[row], list_lengths[row] = (
                doc_hashes[prefix].view(np.int64),
                (2.0 ** doc_levels[prefix]).mean(),
            )
            blocking_keys[row] = (
                doc_hashes[doc_levels == doc_levels[order[len(order) // 2]]]
                .view(np.int64)
                .min()
            )
        return {name: bucket[name] for name in ("doc_id", "text_hash", "copies")} | {
            "n_shingles": sizes,
            "digest": digests,
            "shared": shared,
            "n_shared": n_shared,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "list_length": list_lengths,
            "home": blocking_keys,
        }

    return buckets.apply(
        build_bucket_sets,
        _SHINGLE_SETS_SCHEMA,
        buckets.ask(SketchTally, lambda bucket: _shingles(bucket, width)[2]),
    )


def _shingles(
    bucket: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, SketchTally]:
    """Return each text's sorted, distinct shingle hashes, their offsets, and the bucket's count-min sketch."""
    words = Words.of(bucket["text"], LOWER_CASE_TABLE)
    # Pad short texts so that they yield exactly one window.
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    windows = window_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), width
    )
    text_spans = pairwise(lengths_to_offsets(words.counts + padding).tolist())
    sets = [
        find_runs(np.sort(windows[start : max(start, stop - width + 1)]))[0]
        for start, stop in text_spans
    ]
    hashes = np.concatenate(sets)
    sizes = [len(doc_hashes) for doc_hashes in sets]
    return (
        hashes,
        lengths_to_offsets(sizes),
        SketchTally.of(hashes, np.repeat(bucket["copies"].to_numpy() > 1, sizes)),
    )
