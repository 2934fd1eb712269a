"""Tests for each stage of the corpus pipeline, using synthetic test cases."""

from random import Random

import pytest

import corpus_pipeline
from cardsift.llm.pieces import decode, load_vocabulary
from cardsift.session import written
from tests.llm.corpora import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)


def test_each_stage_handles_target_cases_and_preserves_clean_documents(spark):
    rng, languages = Random(1), list(SYLLABLES)
    clean_docs = {
        doc_id: generate_words(rng, 150, languages[doc_id % 3]) for doc_id in range(120)
    }
    passage = generate_words(rng, 60)
    prefix = generate_words(rng, 80)
    suffix = generate_words(rng, 80)
    duplicate_docs = {
        200: clean_docs[0],
        201: apply_random_edits(rng, clean_docs[3], 1),
    }
    duplicate_docs |= {300: prefix + passage, 301: passage + suffix, 302: passage}
    rows = [
        (
            doc_id,
            " ".join(words),
            languages[doc_id % 3],
            "web" if doc_id < 110 else None,
        )
        for doc_id, words in clean_docs.items()
    ]
    rows += [
        *((doc_id, " ".join(words)) for doc_id, words in duplicate_docs.items()),
        (400, None),
        (401, "12 34"),
        rows[6],
    ]

    docs = with_clashing_columns(documents(spark, rows))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(spark, results[-1] if results else docs, "")))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    filtered_rows, deduplicated_rows, trimmed_rows, mixed_rows = (
        sorted(df.select("doc_id", "text", "n_chars").collect()) for df in results[:-1]
    )

    assert [row.doc_id for row in filtered_rows] == sorted(
        [*clean_docs, 6, *duplicate_docs]
    )
    assert [row.doc_id for row in deduplicated_rows] == [*clean_docs, 300, 301, 302]
    assert trimmed_rows[:120] == deduplicated_rows[:120]
    assert [
        (row.text.split(), row.n_chars - len(row.text)) for row in trimmed_rows[120:]
    ] == [(prefix, 0), (suffix, 0)]
    assert (
        set(mixed_rows) <= set(trimmed_rows)
        and sum(110 <= row.doc_id < 120 for row in mixed_rows) > 15
    )
    decoded_df = decode(results[-1], load_vocabulary())
    assert (
        sorted(decoded_df.select("doc_id", "decoded", "n_chars").collect())
        == mixed_rows
    )
    assert_clashing_columns_preserved(decoded_df)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_corpus_without_text_produces_empty_output(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
