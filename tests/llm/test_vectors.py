"""Tests for nearest-neighbour search and embedding near-duplicate detection against brute-force results."""

from itertools import combinations
from math import inf, isfinite, nan, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsift.llm.embedding_duplicates import find_embedding_duplicates
from cardsift.llm.neighbours import nearest_neighbours
from cardsift.llm.vectors import BLOCK_COMPONENTS, BLOCK_VECTORS, Quantised, block_count
from cardsift.operators import lookup
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    VECTOR_SCHEMA,
    compute_degrees_and_components,
    get_executed_plan,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [-0.0] * 8,
    *([invalid] + [1.0] * 7 for invalid in (None, nan, inf, -inf)),
]


def to_float32(values) -> list[float]:
    return np.asarray(values, np.float32).tolist()


def dot(a: list[float], b: list[float]) -> float:
    return float(np.cumsum(np.multiply(a, b))[-1])


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and all(x is not None and isfinite(x) for x in vector)
        and any(vector)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    centre = rng.normal(size=8)
    vectors = [
        *(
            to_float32(rng.normal(size=8) * 10.0 ** rng.integers(-3, 3))
            for _ in range(150)
        ),
        *(to_float32(centre + rng.normal(size=8) * 0.15) for _ in range(200)),
        *[to_float32(centre * 3)] * 60,
        *(
            to_float32([np.cos(step / 12), np.sin(step / 12), *[0] * 6])
            for step in range(30)
        ),
        to_float32(centre * 1e37),
        to_float32(centre * 1e-40),
        *([[1.0, 2.0, 3.0]] * 3),
        *INVALID_VECTORS,
        *INVALID_VECTORS,
    ]
    ids = rng.permutation(len(vectors)).tolist()
    records = [
        (ids[n], vector, None if n % 31 == 0 else n % 2)
        for n, vector in enumerate(vectors)
    ]
    return [
        *records,
        records[5],
        records[160],
        (None, vectors[161], 1),
        (None, None, None),
    ]


@pytest.fixture(autouse=True)
def narrow_strips(monkeypatch):
    """Lower the pairs-per-strip limit so that even the small test tiles are split into several strips."""
    monkeypatch.setattr("cardsift.llm.vectors._PAIRS_PER_STRIP", 1000)


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_int8_dot_product_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(length)
    vectors = rng.standard_t(3, size=(200, length)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    quantised = Quantised.of(vectors)
    lower, upper = quantised.products(slice(None), quantised)
    assert quantised.codes.dtype == np.int8
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()
    assert (
        np.median((upper - lower) / np.outer(quantised.norms, quantised.norms)) < 0.15
    )
    for row_slice in (slice(0, 1), slice(3, 40), slice(None)):
        assert (
            quantised.ceilings(row_slice, quantised)
            >= (vectors[row_slice] @ vectors.T).max(axis=0)
        ).all()


@pytest.mark.parametrize(
    ("n_vectors", "length", "n_wanted", "expected"),
    [
        (0, 1, 8, 1),
        (100, 1, 8, 1),
        (60_000, 1, 8, 8),
        (3 * BLOCK_VECTORS, 1, 1, 3),
        (40, BLOCK_COMPONENTS // 8, 1, 5),
    ],
)
def test_block_count_scales_with_vector_count_and_dimension(
    spark, n_vectors, length, n_wanted, expected
):
    vectors_df = spark.range(n_vectors).select(
        F.array_repeat(F.col("id").cast("float"), length).alias("embedding")
    )
    assert vectors_df.agg(block_count(BLOCK_VECTORS, n_wanted)).first()[0] == expected


def test_duplicate_vectors_are_pruned_before_shuffle_with_ties_broken_by_lowest_id(
    spark,
):
    duplicates_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "id AS vec_id", "array(1F, float(sign(id + 1))) AS embedding"
    )
    result_df = nearest_neighbours(
        duplicates_df.filter("vec_id IN (1, 29999)"), duplicates_df, k=3
    )
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(result_df).splitlines())
        if "WindowGroupLimit" in line
    )
    expected = {1: [0, 2, 3], 29999: [0, 1, 2]}
    assert sorted(collect_rows(result_df)) == [
        (q, rank, n, 2.0) for q in expected for rank, n in enumerate(expected[q], 1)
    ]


@pytest.mark.parametrize(("k", "block_vectors"), [(20, 60), (1, 10_000), (600, 200)])
def test_nearest_neighbours_match_brute_force(spark, rows, k, block_vectors):
    valid_vectors = {
        vec_id: vector
        for vec_id, vector, _ in rows
        if vec_id is not None and is_valid_vector(vector)
    }
    expected = []
    for query_id, query in valid_vectors.items():
        if query_id % 3 == 0:
            scored = sorted(
                (-dot(query, v), n)
                for n, v in valid_vectors.items()
                if n != query_id and len(v) == len(query)
            )
            expected += [
                (query_id, rank, n, -neg_score)
                for rank, (neg_score, n) in enumerate(scored[:k], start=1)
            ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k, block_vectors
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)


@pytest.mark.parametrize(
    ("within", "block_vectors", "broadcast_bytes"),
    [("label", 40, 0), (None, 10_000, lookup.MAX_BROADCAST_BYTES)],
)
def test_near_duplicates_match_brute_force(
    spark, monkeypatch, rows, within, block_vectors, broadcast_bytes
):
    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        if (within and (a[2] is None or a[2] != b[2])) or not (
            is_valid_vector(a[1]) and is_valid_vector(b[1])
        ):
            return False
        return (
            len(a[1]) == len(b[1])
            and dot(a[1], b[1]) / (sqrt(dot(a[1], a[1])) * sqrt(dot(b[1], b[1])))
            >= 0.98
        )

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    ids = [row[0] for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_near_duplicate(rows[a], rows[b])
    ]
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(
            ids, compute_degrees_and_components(ids, edges)
        )
    ]
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert_same_rows(
        collect_rows(
            find_embedding_duplicates(vectors_df, 0.98, within, block_vectors)
        ),
        expected,
    )


@pytest.mark.parametrize("table", [[], [(0, None, 1)], [(0, [1.0], 1)]])
def test_empty_and_single_row_inputs_have_no_neighbours_or_duplicates(spark, table):
    vectors_df = spark.createDataFrame(table, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
    assert collect_rows(find_embedding_duplicates(vectors_df)) == [
        (0, 0, 0, True)
    ] * len(table)
