"""Tests for repeated passage removal against a brute-force reference."""

from collections import Counter
from random import Random

import pytest

from cardsift.llm import tallies
from cardsift.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_words,
    with_clashing_columns,
    split_words,
)


def build_corpus() -> list[tuple]:
    rng = Random(1)
    passage = generate_words(rng, 60)
    base = generate_words(rng, 300)
    tokenized_docs = [
        *(generate_words(rng, rng.randrange(120)) for _ in range(80)),
        *(
            generate_words(rng, n)
            + passage[: 30 + n]
            + generate_words(rng, 5 * (n % 2))
            for n in range(12)
        ),
        *(apply_random_edits(rng, base, n) for n in range(6)),
        *[generate_words(rng, 35)] * 2,
        *[generate_words(rng, 34)] * 2,
        [word.upper() for word in passage],
        ["again"] * 36,
        ["once"] * 35,
        generate_words(rng, 60_000) + passage[20:],
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t "]).join(words) for words in tokenized_docs),
        *EDGE_CASE_TEXTS,
    ]
    hot_row = (None, " ".join(generate_words(rng, 50)))
    return [
        *enumerate(texts),
        *[hot_row] * 200,
        *[(7, " ".join(generate_words(rng, 40)))] * 2,
        (None, None),
    ]


def expected_rows(rows: list[tuple], width: int) -> Counter:
    tokenized_docs = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(words[n : n + width])
        for words in tokenized_docs
        for n in range(len(words) - width + 1)
    )
    expected = Counter()
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            n
            for n in range(len(words) - width + 1)
            if ngram_counts[tuple(words[n : n + width])] > 1
        ]
        removed_indices = frozenset(
            n for start in starts for n in range(start, start + width)
        )
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            removed_indices,
            tuple(w for n, w in enumerate(words) if n not in removed_indices),
        ] += 1
    return expected


def actual_rows(result_df) -> Counter:
    def get_removed_indices(row) -> frozenset:
        return frozenset(n for span in row.removed_spans for n in range(*span))

    return Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            get_removed_indices(r),
            tuple(split_words(r.text)),
        )
        for r in result_df.collect()
    )


@pytest.mark.parametrize(
    ("width", "bucket_bytes"),
    [(35, tallies.BUCKET_BYTES), (35, 20_000), (3, 50_000), (1, 10**6)],
)
def test_passage_removal_matches_brute_force(spark, width, bucket_bytes):
    rows = build_corpus()
    result_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), width, bucket_bytes
    ).checkpoint()
    assert actual_rows(result_df) == expected_rows(rows, width)
    assert_clashing_columns_preserved(result_df)


@pytest.mark.parametrize(
    ("setting", "value"), [("_COUNTERS_PER_ENTRY", 0), ("MAX_FAN_OUT", 2)]
)
def test_saturated_sketch_or_low_fan_out_does_not_change_results(
    spark, monkeypatch, setting, value
):
    monkeypatch.setattr(tallies, setting, value)
    rows = build_corpus()
    assert actual_rows(
        remove_repeated_passages(documents(spark, rows))
    ) == expected_rows(rows, 35)


def test_preserves_whitespace_in_remaining_text_and_scans_input_once(spark):
    rows = enumerate(
        [
            " Keep\tthis.\n\na b  c\nAnd  this. ",
            "a b c",
            "Ends with\na b c ",
            " own\r\n",
            None,
        ],
        start=1,
    )
    result_df = remove_repeated_passages(documents(spark, rows), width=3)
    texts = {row.doc_id: row.text for row in result_df.collect()}
    assert texts == {
        1: " Keep\tthis.\n\nAnd  this. ",
        2: "",
        3: "Ends with\n",
        4: " own\r\n",
        5: "",
    }
    assert result_df.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert (
        get_executed_plan(result_df)
        .partition("Initial Plan")[0]
        .count("Scan ExistingRDD")
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert actual_rows(
        remove_repeated_passages(documents(spark, rows))
    ) == expected_rows(rows, 35)
