"""Encode and decode text with a SentencePiece BPE model.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that
their concatenation encodes to exactly those two pieces. An Aho-Corasick automaton finds the pieces that end each
prefix, and only one of them is compatible with the last piece of the preceding text. A forward pass records that piece
for every prefix, and backtracking recovers the ids. Merges are never applied to the input text, so encoding takes
linear time even for arbitrarily long words.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardsift.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    to_binary,
    use_small_batches,
)
from cardsift.llm.columns import sanitized_text

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_TOKEN_ID_DTYPE = np.dtype("<i4")
_MAX_CACHE_ENTRIES = 1 << 17
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Non-BPE models, and models that normalise text or trim whitespace, encode this string differently.
_VALIDATION_TEXT = "  The ﬁrst Ａ  unquestionably\tinternationalised 2048 \U0001f9ff\n"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with the space marker replaced by a plain space.

    ``ids`` and ``scores`` cover the regular pieces. ``surfaces`` holds the decoded bytes for every id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, by default ``DEFAULT_MODEL`` under ``$TOKENIZER_DIR``.

    The model must use BPE with byte fallback and apply no normalisation other than adding one leading space.
    """
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ")
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            byte_ids[surfaces[-1]] = piece_id
        elif model.is_control(piece_id) or model.is_unknown(piece_id):
            surfaces.append(model.decode([piece_id]).encode())
        else:
            surfaces.append(piece.encode())
            ids[piece], scores[piece] = piece_id, model.get_score(piece_id)

    byte_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
    vocabulary = Vocabulary(
        ids, scores, byte_ids, surfaces, model.bos_id(), model.eos_id()
    )
    is_complete = (
        len(byte_ids) == 256
        and min(model.bos_id(), model.eos_id()) >= 0
        and set("".join(ids)) <= ids.keys()
    )
    if not is_complete or Encoder(vocabulary).encode(pa.array([_VALIDATION_TEXT]))[0][
        1:-1
    ].tolist() != model.encode(_VALIDATION_TEXT):
        raise ValueError(
            "Only merge-type models with byte fallback, begin and end ids and no normalisation are read"
        )
    return vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary, packed: bool = False) -> DataFrame:
    """Add a ``token_ids`` column with the BOS id, the ids of the full ``text`` and the EOS id.

    The column is an integer array or, if ``packed``, little-endian int32 bytes that training jobs can memory-map.
    Null or empty text encodes to just BOS and EOS. Does not trigger a shuffle.
    """
    use_small_batches(docs.sparkSession)

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            ids, offsets = encoder.encode(texts)
            yield (
                to_binary(ids, offsets)
                if packed
                else pa.ListArray.from_arrays(offsets, ids)
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that uses token_ids.
    return docs.withColumn(
        "token_ids", encode_pieces.asNondeterministic()(sanitized_text())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, accepting either output format of :func:`encode`.

    Null ``token_ids`` decode to an empty string, and each invalid UTF-8 byte to U+FFFD. An out-of-vocabulary id fails
    the job. The round trip is lossless, except that the model's space marker decodes to a space.
    """
    use_small_batches(df.sparkSession)

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(vocabulary)
        for ids in batches:
            if pa.types.is_list(ids.type):
                yield decoder.decode(
                    ids.flatten().to_numpy(),
                    lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
                )
            else:
                yield decoder.decode(*from_binary(ids.fill_null(b""), _TOKEN_ID_DTYPE))

    return df.withColumn("decoded", decode_pieces("token_ids"))


class Encoder:
    """Per-task BPE encoder backed by an Aho-Corasick automaton and bounded caches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

        # A byte pair that occurs in no piece is always a token boundary. Splitting there yields cacheable segments.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in vocabulary.ids), np.uint8
        )
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[piece_bytes[:-1], piece_bytes[1:]] = False
        self._is_cut[:, 0x80:0xC0] = False

        self._merges = cache(self._merges)
        self._is_compatible = lru_cache(_MAX_CACHE_ENTRIES)(self._is_compatible)
        self._segment_ids = lru_cache(_MAX_CACHE_ENTRIES)(self._segment_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = to_binary(data, segment_offsets).dictionary_encode()
        unique_segments = segments.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.array(
            [self._segment_ids(segment) for segment in unique_segments], pa.binary()
        )
        ids, id_offsets = from_binary(encoded.take(segments.indices), _TOKEN_ID_DTYPE)

        offsets = id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        special_ids = np.tile(
            [self._vocabulary.begin_id, self._vocabulary.end_id], len(texts)
        )
        return np.insert(
            ids, np.repeat(offsets, 2)[1:-1], special_ids
        ), offsets + 2 * np.arange(len(offsets))

    def _segment_ids(self, segment: str) -> bytes:
        # Last piece of each prefix. Empty at position 0 and after an out-of-vocabulary character.
        last_piece = [""] * (len(segment) + 1)
        for end, piece in self._automaton.iter(segment):
            if not last_piece[end + 1] and self._is_compatible(
                last_piece[end + 1 - len(piece)], piece
            ):
                last_piece[end + 1] = piece

        reversed_ids, end = [], len(segment)
        while end:
            if last_piece[end]:
                reversed_ids.append(self._vocabulary.ids[last_piece[end]])
            else:
                reversed_ids.extend(
                    self._vocabulary.byte_ids[byte]
                    for byte in reversed(segment[end - 1].encode())
                )
            end -= len(last_piece[end]) or 1
        return np.array(reversed_ids[::-1], _TOKEN_ID_DTYPE).tobytes()

    def _is_compatible(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. The leftmost merge wins ties."""
        if not left or not self._merges(right):
            return bool(self._merges(right))
        left_steps = iter(self._merges(left))
        right_steps = iter(self._merges(right))
        (left_score, _, left_suffix), (right_score, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._vocabulary.scores.get(
                left_suffix + right_prefix, -inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, left_suffix = next(left_steps)
            else:
                right_score, right_prefix, _ = next(right_steps)

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the steps that build ``piece`` from its characters, as (next merge score, first symbol, last symbol).

        Returns an empty list if the piece is unreachable through BPE merges.
        """
        symbols, steps = list(piece), []
        while True:
            scores = [
                self._vocabulary.scores.get(a + b, -inf) for a, b in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == -inf:
                return steps if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class Decoder:
    """Per-task decoder backed by vocabulary lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in vocabulary.surfaces])
        self._spaced = {
            piece_id
            for piece, piece_id in vocabulary.ids.items()
            if piece.startswith(" ")
        }

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``offsets`` to a string."""
        data, byte_offsets = from_binary(self._surfaces.take(ids), np.uint8)
        texts = []
        for start, stop in pairwise(offsets.tolist()):
            # A multi-byte character cannot span a control token.
            boundaries = [
                start - 1,
                *(start + np.flatnonzero(self._is_control[ids[start:stop]])),
                stop,
            ]
            runs = [
                (left + 1, right)
                for left, right in pairwise(boundaries)
                if left + 1 < right
            ]
            text = "".join(
                _decode_utf8(data[byte_offsets[first] : byte_offsets[end]].tobytes())
                for first, end in runs
            )
            texts.append(text[1:] if runs and ids[runs[0][0]] in self._spaced else text)
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
