"""Vectorized tokenization of text batches, and hashing of words and word sequences."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.arrays import lengths_to_offsets, from_binary, concat_ranges

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Multipliers from the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def build_byte_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps every non-word byte to a space."""
    return bytes(byte if is_word_byte(bytes([byte])) else _SPACE for byte in range(256))


# Words are delimited by ASCII whitespace (space, and tab through carriage return). The second table lowercases A-Z.
PRESERVE_CASE_TABLE = build_byte_table(lambda byte: not byte.isspace())
LOWER_CASE_TABLE = PRESERVE_CASE_TABLE.lower()


@dataclass(frozen=True)
class Words:
    """Tokenized texts concatenated in ``data``, each with a leading space at its offset in ``text_bounds``.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, table: bytes) -> "Words":
        """Translate ``texts`` with a :func:`build_byte_table` table and split on spaces. Texts must not be null."""
        prefixed_texts = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        raw, text_offsets = from_binary(prefixed_texts, np.uint8)
        data = np.frombuffer(raw.tobytes().translate(table) + b" " * 8, np.uint8)
        is_space = data == _SPACE
        edges = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        return self.span_hashes(self.starts, self.ends, seed)

    def span_hashes(
        self, starts: np.ndarray, ends: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        key = mix(np.array([seed + 1], np.uint64))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = mix(
                (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
                ^ key
            )
            return mix(chunks + remaining_bytes.view(np.uint64))

        lengths = ends - starts
        hashes = hash_chunks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        tail_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_tail_chunks)
        tail_hashes = hash_chunks(
            np.repeat(starts[long_spans], n_tail_chunks) + tail_offsets,
            np.repeat(lengths[long_spans], n_tail_chunks) - tail_offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix(hashes[:-step] * _GOLDEN + hashes[step:])
        current_width += step
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of every window that fits within one text, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - (width - 1), 0)
    return concat_ranges(offsets[:-1], counts), counts
