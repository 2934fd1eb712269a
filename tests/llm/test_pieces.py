"""Tests for the prefix-table encoder and the decoder against the SentencePiece library."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardsift.llm.pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    decode,
    encode,
    load_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    generate_words,
    with_clashing_columns,
)

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
)
VOCABULARY = load_vocabulary()
ENCODER = Encoder(VOCABULARY)
DECODER = Decoder(VOCABULARY)


def assert_matches_reference_tokenizer(texts: list[str]) -> None:
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    expected = REFERENCE_TOKENIZER.encode(texts, add_bos=True, add_eos=True)
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected
    assert DECODER.decode(ids, offsets).to_pylist() == REFERENCE_TOKENIZER.decode(
        expected
    )


def test_encoding_matches_reference_for_all_pieces_and_random_concatenations():
    rng, pieces = Random(1), list(VOCABULARY.ids)
    concatenations = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=6))
        for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(pieces + concatenations)


def test_tie_breaking_matches_reference_for_repeated_characters():
    runs = [
        unit * n
        for unit in (" ", "a", "-", "=", "ab", "\r", "▁", ". ")
        for n in range(1, 70)
    ]
    assert_matches_reference_tokenizer(
        [text for run in runs for text in (run, f"x{run}the", f"{run}\n{run}é")]
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text() | st.text("ab e▁<s>/\n\x00é漢"), min_size=1, max_size=4))
def test_encoding_matches_reference_for_arbitrary_text(texts):
    assert_matches_reference_tokenizer(texts)


def test_decoding_matches_reference_for_random_token_ids():
    rng = Random(2)
    candidate_ids = [
        0,
        1,
        2,
        3 + 0x20,
        3 + 0xE2,
        3 + 0x96,
        3 + 0x81,
        3 + 0xC3,
        3 + 0xA9,
        3 + 0xFF,
        259,
        272,
        28705,
        28706,
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(1, 7)) for _ in range(5000)]
    offsets = np.cumsum([0, *map(len, sequences)])
    assert DECODER.decode(
        np.concatenate(sequences), offsets
    ).to_pylist() == REFERENCE_TOKENIZER.decode(sequences)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_and_long_documents_round_trip_without_shuffle(spark, packed):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(Random(3), 400_000)),
        "ab" * 100_000,
        "x",
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [(doc_id if doc_id else None, text) for doc_id, text in enumerate(texts)],
        )
    )
    result_df = decode(
        encode(docs.withColumn("token_ids", F.lit(0)), VOCABULARY, packed), VOCABULARY
    )
    rows = result_df.select("text", "token_ids", "decoded").toArrow().to_pylist()
    assert len(rows) == len(texts)
    for text, ids, decoded in (row.values() for row in rows):
        ids = np.frombuffer(ids, "<u4").tolist() if packed else ids
        assert ids == REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        assert decoded == (text or "")
    assert_clashing_columns_preserved(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_null_token_ids_invalid_utf8_and_empty_input(spark):
    assert (
        decode(spark.sql("SELECT CAST(NULL AS array<int>) AS token_ids"), VOCABULARY)
        .first()
        .decoded
        == ""
    )
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        decode(encode(invalid_utf8_df, VOCABULARY), VOCABULARY).first().decoded == "a�b"
    )
    assert decode(encode(documents(spark, []), VOCABULARY), VOCABULARY).collect() == []
