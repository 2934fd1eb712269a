"""Exact substring deduplication: remove passages that occur more than once in a corpus.

A count-min sketch filters out most windows at a cost of four bytes each. Only the remaining candidates are grouped by
128-bit fingerprint to eliminate false positives. The sketch never underestimates, so no duplicate is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cardsift.llm.arrays import (
    lengths_to_offsets,
    count_per_segment,
    from_binary,
    to_binary,
)
from cardsift.llm.columns import AliasedTable, repeat_rows, sanitized_text
from cardsift.llm.tallies import BUCKET_BYTES, Buckets, ExactTally, SketchTally
from cardsift.llm.words import PRESERVE_CASE_TABLE, Words, window_hashes, window_starts

WINDOW_WORDS = 35

_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"


def remove_repeated_passages(
    docs: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``width`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including the
    first, even within a single document or across duplicate rows. Duplicates are detected on the original input. Each
    word is removed with its trailing whitespace and everything else is preserved, so a text with fewer than ``width``
    words is unchanged. A null text becomes an empty string.

    Returns all rows and columns of ``docs`` plus ``n_words``, ``n_removed`` and ``removed_spans``. Spans are
    half-open ranges of zero-based word indices.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    aliased = AliasedTable(docs, *result_schema.names)
    buckets = Buckets.of(aliased.rows(text=sanitized_text()), bucket_bytes)
    passthrough_schema = buckets.rows.select(*aliased.columns, "copies").schema

    def deduplicate_bucket(
        bucket: pa.Table, levels: np.ndarray, counts: np.ndarray
    ) -> dict:
        windows = _Windows(bucket, width)
        candidates, tally = windows.suspects(levels)
        result = _remove_windows(
            bucket["text"], windows.words, candidates[counts[tally.places] > 1], width
        )
        return result | {name: bucket[name] for name in passthrough_schema.names}

    levels = buckets.ask(SketchTally, lambda bucket: _Windows(bucket, width).sketch)
    counts = buckets.ask(
        ExactTally,
        lambda bucket, bucket_levels: _Windows(bucket, width).suspects(bucket_levels)[
            1
        ],
        levels,
    )
    deduplicated_df = buckets.apply(
        deduplicate_bucket,
        StructType([*passthrough_schema, *result_schema]),
        levels,
        counts,
    )
    return aliased.restored(repeat_rows(deduplicated_df, "copies"))


class _Windows:
    """Sliding word windows over one bucket of documents."""

    def __init__(self, bucket: pa.Table, width: int):
        self.words = Words.of(bucket["text"], PRESERVE_CASE_TABLE)
        self._width = width
        self._starts, counts = window_starts(self.words.bounds, width)
        self._copies = np.repeat(bucket["copies"].to_numpy(), counts)
        self._hashes = window_hashes(self.words.hashes(), width)[self._starts]

    @property
    def sketch(self) -> SketchTally:
        return SketchTally.of(self._hashes, self._copies > 1)

    def suspects(self, levels: np.ndarray) -> tuple[np.ndarray, ExactTally]:
        """Return the start indices and exact tally of windows that the merged sketch flags as candidate duplicates."""
        candidates = np.flatnonzero(self.sketch.levels_of(self._hashes, levels))
        starts = self._starts[candidates]
        secondary_hashes = window_hashes(self.words.hashes(seed=1), self._width)[starts]
        return starts, ExactTally.of(
            np.column_stack([self._hashes[candidates], secondary_hashes]),
            self._copies[candidates],
        )


def _remove_windows(
    texts: pa.ChunkedArray, words: Words, starts: np.ndarray, width: int
) -> dict:
    """Remove the windows at ``starts``, which must be sorted ascending, and return the result columns."""
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (np.diff(starts) > width) | (np.diff(doc_indices) > 0)
    span_starts = starts[is_gap[:-1]]
    span_stops = starts[is_gap[1:]] + width
    doc_indices = doc_indices[is_gap[:-1]]

    # Use the original bytes, because words.data normalizes whitespace to spaces and prepends a space to each text.
    data, text_offsets = from_binary(texts, np.uint8)
    byte_starts = words.starts[span_starts] - (doc_indices + 1)
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[span_stops] - (doc_indices + 1),
        text_offsets[doc_indices + 1],
    )
    n_bytes = np.diff(text_offsets) - np.bincount(
        doc_indices, byte_stops - byte_starts, len(texts)
    ).astype(np.int64)

    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[doc_indices],
            span_stops - words.bounds[doc_indices],
        ],
        ["start", "stop"],
    )
    return {
        "text": to_binary(
            data[~_ranges_to_mask(byte_starts, byte_stops, len(data))],
            lengths_to_offsets(n_bytes),
        ),
        "n_words": words.counts,
        "n_removed": count_per_segment(
            _ranges_to_mask(span_starts, span_stops, len(words.starts)), words.bounds
        ),
        "removed_spans": pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)), spans
        ),
    }


def _ranges_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Convert sorted, non-overlapping ranges to a boolean mask."""
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), [length]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
