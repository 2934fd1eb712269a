"""Tests for the shingle-based Jaccard similarity join against a brute-force reference."""

from fractions import Fraction
from functools import cache
from itertools import combinations
from random import Random

import pytest

from cardsift.llm.jaccard import (
    find_cheapest_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from cardsift.llm.set_blocks import SetBlocks
from cardsift.operators import lookup
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    compute_degrees_and_components,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
    split_words,
)


@cache
def corpus() -> list[tuple]:
    rng = Random(5)
    texts = [generate_words(rng, rng.randrange(1, 80)) for _ in range(60)]
    boilerplate = generate_words(rng, 60)
    for size in (*range(1, 16), 24, 49, 54, 104, 400):
        base = generate_words(rng, size)
        texts += [
            base,
            [word.upper() for word in base],
            *(apply_random_edits(rng, base, n) for n in (1, 1, 2, 4)),
        ]
        texts += [
            base[: size - n_trimmed]
            for n_trimmed in (1, 2, (size - 4) // 5, (size - 4) // 5 + 1)
        ]
    cluster_base = generate_words(rng, 120)
    chain = generate_words(rng, 400)
    long_doc = generate_words(rng, 30_000)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(4)) for _ in range(200)
    ]
    texts += [chain[start : start + 94] for start in range(0, 300, 10)]
    texts += [
        boilerplate + generate_words(rng, rng.randrange(1, 25)) for _ in range(60)
    ]
    texts = [
        *map(" ".join, [*texts, long_doc, apply_random_edits(rng, long_doc, 300)]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÀB c",
        "àb C",
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        *[rows[1]] * 100,
        (None, texts[2]),
        (None, "alone"),
        (rows[3][0], texts[4]),
        (None, None),
    ]


def expected_rows(
    rows: list[tuple], threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    texts = [split_words(text, lower=True) for _, text in rows]
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [
        (
            {tuple(w[n : n + width]) for n in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in texts
    ]

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            threshold
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return [
        (doc_id, len(shingles), component_id, degree)
        for doc_id, shingles, (degree, component_id) in zip(
            ids, shingle_sets, compute_degrees_and_components(ids, edges)
        )
    ]


@pytest.mark.parametrize(
    "tuning",
    [
        {},
        {"boundary": 0, "block_shingles": 300},
        {"boundary": 45, "block_shingles": 300, "bucket_bytes": 10_000},
        {"boundary": 1000, "block_shingles": 2000},
    ],
)
def test_degrees_and_components_match_brute_force_for_any_boundary(spark, tuning):
    docs = with_clashing_columns(documents(spark, corpus()))
    assert_same_rows(
        collect_rows(jaccard_join(docs, **tuning)), expected_rows(corpus())
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.5", 2), ("1", 3)])
def test_custom_threshold_and_width_with_broadcast_disabled(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    result_df = jaccard_join(
        documents(spark, corpus()), float(threshold), width, block_shingles=3000
    )
    assert_same_rows(collect_rows(result_df), expected_rows(corpus(), threshold, width))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "only one text")]])
def test_handles_input_without_similar_pairs(spark, rows):
    assert_same_rows(
        collect_rows(jaccard_join(documents(spark, rows))), expected_rows(rows)
    )


def test_boundary_minimizes_total_cost():
    assert (
        find_cheapest_boundary([(5, 1, 10), (10, 12, 10), (20, 10, 30), (80, 500, 40)])
        == 20
    )
    assert find_cheapest_boundary([(5, 10, 1)]) == find_cheapest_boundary([]) == 0


def test_deduplication_by_connected_component_matches_brute_force(spark):
    rows = [(doc_id, text) for doc_id, (_, text) in enumerate(corpus())]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), boundary=70, block_shingles=150
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {component_id for _, _, component_id, _ in expected_rows(rows)}
    )


def test_large_cluster_deduplication_uses_few_probes_and_finds_transitive_matches(
    spark, monkeypatch
):
    rng = Random(3)
    original_links = SetBlocks.links
    probe_counts = []

    def links_spy(blocks, visits, *args, **kwargs):
        probe_counts.append(visits.count())
        return original_links(blocks, visits, *args, **kwargs)

    base = generate_words(rng, 150)
    tail = generate_words(rng, 90)
    cluster = [apply_random_edits(rng, base, 1) for _ in range(2000)]
    # Only the first document in the chain matches the cluster; the rest connect through their predecessors.
    chain = [base + tail[:length] for length in (20, 55, 90)]
    dissimilar_doc = base[:110] + generate_words(rng, 40)
    texts = [*cluster, *chain, dissimilar_doc, dissimilar_doc]
    monkeypatch.setattr(SetBlocks, "links", links_spy)
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), block_shingles=2000
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        len(texts) - 2,
    ]
    assert sum(probe_counts) < 4 * len(texts)


def test_near_duplicates_with_repeated_edits_probe_few_blocks_in_large_corpus(
    spark, monkeypatch
):
    rng = Random(7)
    original_links = SetBlocks.links
    probe_counts = []

    def links_spy(blocks, visits, *args, **kwargs):
        probe_counts.append(visits.count())
        return original_links(blocks, visits, *args, **kwargs)

    base = generate_words(rng, 150)
    texts = [
        *(apply_random_edits(rng, base, 2) for _ in range(60)),
        *(generate_words(rng, 3000) for _ in range(100)),
    ]
    # Duplicate each text so that even the shingles introduced by edits occur in multiple documents.
    rows = list(enumerate(map(" ".join, texts * 2)))
    monkeypatch.setattr(SetBlocks, "links", links_spy)
    result_df = jaccard_join(documents(spark, rows), boundary=0, block_shingles=12_000)
    assert_same_rows(collect_rows(result_df), expected_rows(rows))
    assert sum(probe_counts) < 5 * 60


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    rng = Random(2)
    base = generate_words(rng, 200)
    original, near_duplicate, unrelated, unique = map(
        " ".join,
        (
            base,
            apply_random_edits(rng, base, 1),
            generate_words(rng, 50),
            generate_words(rng, 50),
        ),
    )
    retained_rows = [
        (2, near_duplicate),
        (5, unrelated),
        (6, None),
        (7, None),
        (8, ""),
        (9, unique),
        (None, "no id"),
    ]
    duplicate_rows = [
        (3, original),
        (4, original),
        (None, original),
        (5, unrelated),
        (9, near_duplicate),
        (None, "no id"),
    ]
    docs = with_clashing_columns(documents(spark, retained_rows + duplicate_rows))
    result_df = drop_near_duplicates(docs)
    assert_same_rows(collect_rows(result_df.select("doc_id", "text")), retained_rows)
    assert result_df.dtypes == docs.dtypes
    assert_clashing_columns_preserved(result_df)
