"""Tests for the corpus queries on the sample tables."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardsift.llm import expected_sql, queries
from cardsift.llm.__main__ import main
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.test_pieces import REFERENCE_TOKENIZER


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    return dict(
        collect_rows(
            pq.read_table(f"{folder}/{table}.parquet", columns=["doc_id", column])
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.embedding_neighbours, expected_sql.EMBEDDING_NEIGHBOURS),
        (queries.passage_removal, expected_sql.PASSAGE_REMOVAL),
        (queries.near_duplicate_documents, expected_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, expected_sql.NEAR_DUPLICATE_EMBEDDINGS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)


def test_token_digests_match_reference_tokenizer(spark, folder):
    expected = []
    for doc_id, text in read_column_by_doc_id(folder, "documents", "text").items():
        ids = REFERENCE_TOKENIZER.encode(text, add_bos=True, add_eos=True)
        digests = (
            sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), REFERENCE_TOKENIZER.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_rows(queries.piece_round_trip(spark, folder)), expected)


def test_manifest_lists_each_document_once_and_reassigns_only_to_new_shard(
    spark, folder
):
    manifest = queries.shard_manifest(spark, folder).collect()
    texts = read_column_by_doc_id(folder, "documents", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert {row.shard for row in manifest} == set(range(24))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {24}


def test_cli_writes_source_mix_of_approximately_corpus_size(spark, folder, tmp_path):
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    main(["source_mix", folder, str(tmp_path / "mix"), "--conf", timezone_conf])
    n_documents = len(read_column_by_doc_id(folder, "documents", "source"))
    assert spark.read.parquet(str(tmp_path / "mix")).count() == pytest.approx(
        n_documents, rel=0.1
    )


def test_language_identification_accuracy_on_held_out_documents(spark, folder):
    labels = read_column_by_doc_id(folder, "documents", "lang")
    predictions = queries.document_languages(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )


def test_toxicity_per_class_recall_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = read_column_by_doc_id(folder, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    for label, min_recall in ((1, 0.93), (0, 0.99)):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in predictions
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= min_recall
        )


def test_base_scores_match_reference_sql_and_model_beats_baseline_on_held_out_texts(
    spark, folder
):
    scores = queries.likelihood_scores(spark, folder)
    assert_matches_sql(scores.drop("score"), expected_sql.WORD_COUNT_SCORES, folder)
    held_out = scores.filter("held_out").collect()
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.2
    )
