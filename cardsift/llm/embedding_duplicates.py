"""Near-duplicate detection for embeddings using exact cosine similarity.

Each label's vectors are split into blocks, and each pair of blocks (a tile) is one task, so large labels cause no skew.
Int8-quantised dot products with error bounds resolve nearly all pairs. Only pairs whose bounds straddle the threshold
are recomputed in double precision.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.text import quoted_name
from cardsift.llm.links import (
    LINK_SUMMARY_SCHEMA,
    TileLinks,
    compute_clusters,
    deduplicate_to_nodes,
    with_clusters,
)
from cardsift.llm.vectors import (
    BLOCK_VECTORS,
    Quantised,
    block_count,
    exact_dot_products,
    is_valid_vector,
    to_matrix,
    chunk_tile_rows,
)
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import scratch, get_shuffle_partitions, written

MIN_COSINE = 0.98


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = MIN_COSINE,
    group_col: str | None = "label",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows, including exact duplicates, are linked if they have the same ``group_col`` value and dimension and their
    cosine similarity is at least ``threshold``. Without ``group_col``, all rows are compared. A row has no links if
    that column is null, or if its vector is null, zero or contains a null or non-finite element. ``component_id`` is
    the minimum non-null id in the row's connected component, including its own. ``kept`` is true if the ids match.

    Each task holds two blocks of up to roughly ``block_vectors`` vectors, or fewer for high-dimensional vectors.
    """
    label = F.col(quoted_name(group_col)) if group_col else F.lit(0)
    df = vectors_df.select(F.col("vec_id").cast("long"), "embedding", label).toDF(
        "vec_id", "embedding", "label"
    )
    hashes = (
        F.xxhash64(F.lit(seed), "label", "embedding").alias(f"half{seed}")
        for seed in (0, 1)
    )
    is_valid = F.col("label").isNotNull() & is_valid_vector(F.col("embedding"))
    df = df.withColumn("digest", F.when(is_valid, F.struct(*hashes)))

    with scratch(vectors_df.sparkSession):
        nodes_df = deduplicate_to_nodes(
            df.filter(is_valid), "vec_id", F.lit(1), "label", "embedding"
        )
        nodes_df = written(nodes_df.withColumn("length", F.size("embedding")))
        tiles = _replicate_to_tiles(
            nodes_df.drop("digest", "first_id"), block_vectors
        ).groupBy("label", "length", "low", "high")
        clusters = compute_clusters(
            nodes_df,
            tiles.applyInArrow(
                lambda tile: _find_tile_links(tile, threshold), LINK_SUMMARY_SCHEMA
            ),
        )

    clustered_df = with_clusters(df.select("vec_id", "digest"), "vec_id", clusters)
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return clustered_df.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def _replicate_to_tiles(nodes_df: DataFrame, block_vectors: int) -> DataFrame:
    """Assign each node a ``block`` and replicate it to every block pair (``low``, ``high``) containing that block."""
    n_blocks = block_count(
        block_vectors, isqrt(2 * get_shuffle_partitions(nodes_df.sparkSession))
    )
    block_counts_df = nodes_df.groupBy("label", "length").agg(
        n_blocks.alias("n_blocks")
    )
    blocks_df = join_lookup(
        nodes_df, Measured.of(block_counts_df), ["label", "length"], "inner"
    )
    blocks_df = blocks_df.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
    replicated_df = blocks_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return replicated_df.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    left_block, right_block = (
        tile.filter(pc.equal(tile["block"], tile[side])) for side in ("high", "low")
    )
    links = TileLinks(left_block, right_block)
    if not len(left_block) or not len(right_block):
        return links.summary()
    left = _rescale_vectors(to_matrix(left_block["embedding"]))
    right = _rescale_vectors(to_matrix(right_block["embedding"]))
    left_norms = _norms(left)
    right_norms = _norms(right)
    left_codes = Quantised.of(left / left_norms[:, None])
    right_codes = Quantised.of(right / right_norms[:, None])

    is_diagonal = tile["low"][0] == tile["high"][0]
    for chunk in chunk_tile_rows(len(left), len(right)):
        target_codes = right_codes[: chunk.stop] if is_diagonal else right_codes
        candidates = np.flatnonzero(
            left_codes.ceilings(chunk, target_codes) >= threshold
        )
        lower, upper = left_codes.products(chunk, right_codes[candidates])
        is_linked = upper >= threshold
        if is_diagonal:
            is_linked &= candidates < np.arange(chunk.start, chunk.stop)[:, None]
        rows, columns = np.nonzero(is_linked & (lower < threshold))
        dot_products = exact_dot_products(left[chunk], right, rows, candidates[columns])
        is_linked[rows, columns] = (
            dot_products / (left_norms[chunk][rows] * right_norms[candidates[columns]])
            >= threshold
        )
        for row in np.flatnonzero(is_linked.any(axis=1)):
            links.add(chunk.start + row, candidates[is_linked[row]])
    return links.summary()


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is preserved exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    indices = np.arange(len(vectors))
    return np.sqrt(exact_dot_products(vectors, vectors, indices, indices))
