"""Exact nearest-neighbour search by inner product, implemented as a block matrix join.

Each tile, a pair of one query block and one candidate block, is processed in one task. Int8 dot products with error
bounds prune pairs that cannot be in a query's top k, and the few remaining pairs are rescored in double precision. A
heap then merges each query's partial results. The bounds are guaranteed, so pruning never drops a true neighbour.
"""

import heapq
from collections.abc import Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.llm.arrays import find_runs
from cardsift.llm.vectors import (
    BLOCK_VECTORS,
    Quantised,
    block_count,
    exact_dot_products,
    is_valid_vector,
    to_matrix,
    chunk_tile_rows,
)
from cardsift.session import get_shuffle_partitions

N_NEIGHBOURS = 20

_TOP_K_SCHEMA = "query_id long, vec_id array<long>, score array<double>"
_TOP_K_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)
_QUERIES_PER_BATCH = 1024


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = N_NEIGHBOURS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1, and ties go to the smaller id. A query never matches its own id or a vector of another dimension,
    and gets fewer than ``k`` rows if there are too few candidates. Rows with a null id are dropped, as are vectors that
    are null, zero or contain a null or non-finite component. Duplicate rows count once, and results for queries with
    the same id are merged.

    A task holds at most about ``block_vectors`` vectors per side, or fewer if they are high-dimensional. Each vector
    is shuffled once per block of the other side.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour")
    n_query_blocks = queries.agg(block_count(block_vectors, 1)).first()[0]
    n_target_blocks = ceil(
        get_shuffle_partitions(candidates.sparkSession) / n_query_blocks
    )
    n_blocks = candidates.agg(block_count(block_vectors, n_target_blocks)).first()[0]
    queries = _filter_valid_vectors(queries)
    candidates = _prune_duplicate_candidates(_filter_valid_vectors(candidates), k)
    tiles = _replicate_to_tiles(queries, True, n_query_blocks, n_blocks).union(
        _replicate_to_tiles(candidates, False, n_blocks, n_query_blocks)
    )
    partial_top_k = tiles.groupBy("query_block", "block", "length").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k), _TOP_K_SCHEMA
    )
    merged = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    merged = merged.mapInArrow(lambda batches: _merge_top_k(batches, k), _TOP_K_SCHEMA)
    ranked = merged.select("query_id", F.posexplode(F.arrays_zip("vec_id", "score")))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding"))
    )
    return (
        valid_vectors.select(F.col("vec_id").cast("long"), "embedding")
        .toDF("vec_id", "embedding")
        .distinct()
    )


def _prune_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` lowest ids for each distinct embedding.

    Duplicates tie for every query, so only the ``k`` lowest ids other than the query's own can be returned. Spark also
    applies this window limit before the shuffle, so a large group of duplicates is never shuffled to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _replicate_to_tiles(
    vectors: DataFrame, is_query: bool, n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash each vector to a block on its side of the join and replicate it for every block on the other side."""
    block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)).cast("int")
    other_block = F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
    return vectors.select(
        "*",
        F.lit(is_query).alias("is_query"),
        F.size("embedding").alias("length"),
        (block if is_query else other_block).alias("query_block"),
        (other_block if is_query else block).alias("block"),
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"]))
    if not len(queries) or not len(candidates):
        return _TOP_K_ARROW_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    left = to_matrix(queries["embedding"])
    right = to_matrix(candidates["embedding"])
    left_codes = Quantised.of(left)
    right_codes = Quantised.of(right)
    kth = max(len(candidate_ids) - k, 0)

    results = []
    for chunk in chunk_tile_rows(len(left), len(right)):
        lower, upper = left_codes.products(chunk, right_codes)
        is_self_match = query_ids[chunk, None] == candidate_ids
        lower[is_self_match] = -np.inf
        # At least k candidates are guaranteed to reach this score, so prune those whose upper bound is below it.
        threshold = np.partition(lower, kth, axis=1)[:, kth, None]
        rows, columns = np.nonzero((upper >= threshold) & ~is_self_match)
        scores = exact_dot_products(left[chunk], right, rows, columns)

        order = np.lexsort((candidate_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        matched_rows, offsets = find_runs(rows[top_k])
        arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (candidate_ids[columns[top_k]], scores[top_k])
        )
        results.append(
            pa.table(
                [query_ids[chunk][matched_rows], *arrays], schema=_TOP_K_ARROW_SCHEMA
            )
        )
    return pa.concat_tables(results)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial results with a heap of size ``k``. The input must be sorted by ``query_id``."""
    rows = (row for batch in batches for row in batch.to_pylist())
    merged = []
    for query_id, group in groupby(rows, itemgetter("query_id")):
        entries = (
            (-score, vec_id)
            for row in group
            for vec_id, score in zip(row["vec_id"], row["score"])
        )
        neg_scores, vec_ids = zip(*heapq.nsmallest(k, entries))
        merged.append(
            {
                "query_id": query_id,
                "vec_id": vec_ids,
                "score": [-neg_score for neg_score in neg_scores],
            }
        )
        if len(merged) == _QUERIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(merged, _TOP_K_ARROW_SCHEMA)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, _TOP_K_ARROW_SCHEMA)
