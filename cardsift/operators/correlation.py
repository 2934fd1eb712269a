"""Pearson correlation for every pair of columns, using pairwise complete observations.

Hundreds of ``corr`` aggregates overflow whole-stage code generation, and MLlib's matrix cannot skip missing values.
Instead, each task reduces its rows to centred moments with a few matrix products, and Spark merges them per pair.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.functions.text import quoted_name

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (a, b) describes column a over the rows where column b is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and ``correlation`` for each pair of ``columns``, with ``feature_a`` < ``feature_b``.

    Null, NaN and infinite values are treated as missing. The correlation is null if either column is constant.
    """
    names = sorted(columns)
    values_df = df.selectExpr(*(f"double({quoted_name(name)})" for name in names))
    partials_df = values_df.mapInArrow(
        _task_moments,
        "pair long, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double",
    )

    # Pool the partial means as offsets from one of them, so that a constant column has exactly zero variance.
    pair_window = Window.partitionBy("pair")
    offsets = {
        side: F.col(f"mean_{side}") - F.max_by(f"mean_{side}", "n").over(pair_window)
        for side in "ab"
    }
    n, a, b = F.col("n"), F.col("a"), F.col("b")
    pooled_df = (
        partials_df.withColumns(offsets)
        .groupBy("pair")
        .agg(
            F.sum(n).cast("bigint").alias("n_pairs"),
            *(
                (
                    F.sum(moment)
                    + F.sum(n * x * y)
                    - F.sum(n * x) * F.sum(n * y) / F.sum(n)
                ).alias(moment)
                for moment, x, y in (
                    ("squares_a", a, a),
                    ("squares_b", b, b),
                    ("products", a, b),
                )
            ),
        )
    )

    indices_a, indices_b = np.triu_indices(len(names), 1)
    pairs_df = df.sparkSession.range(len(indices_a), numPartitions=1).toDF("pair")
    coefficient = F.try_divide(
        F.col("products"), F.sqrt("squares_a") * F.sqrt("squares_b")
    )
    return pairs_df.join(pooled_df, "pair", "left").select(
        F.lit(names)[F.lit(indices_a)[F.col("pair")]].alias("feature_a"),
        F.lit(names)[F.lit(indices_b)[F.col("pair")]].alias("feature_b"),
        F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
        F.when(F.abs(coefficient) > 1, F.signum(coefficient))
        .otherwise(coefficient)
        .alias("correlation"),
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments = (
        _batch_moments(
            np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            ).T
        )
        for batch in batches
        if batch.num_rows
    )
    first = next(moments, None)
    if first is None:
        return
    total = reduce(_merge_moments, moments, first)
    a, b = np.triu_indices(len(total.n), 1)
    yield pa.record_batch(
        {
            "pair": np.arange(len(a)),
            "n": total.n[a, b],
            "mean_a": total.mean[a, b],
            "mean_b": total.mean[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    ).filter(pa.array(total.n[a, b] > 0))


def _batch_moments(values: np.ndarray) -> _Moments:
    is_finite = np.isfinite(values)
    origin = np.where(
        is_finite.any(axis=0),
        values[is_finite.argmax(axis=0), np.arange(values.shape[1])],
        0.0,
    )
    shifted = np.where(is_finite, values - origin, 0.0)
    mask = is_finite.astype(float)

    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted**2).T @ mask
    offset = sums / np.maximum(n, 1)
    mean = origin[:, None] + offset
    squares = raw_squares - sums * offset
    products = shifted.T @ shifted - sums * offset.T

    for a, b in np.argwhere(squares < _CANCELLATION_THRESHOLD * raw_squares):
        x, y = values[:, [a, b]][is_finite[:, a] & is_finite[:, b]].T
        mean[a, b] = x[0] + (x - x[0]).mean()
        squares[a, b] = ((x - mean[a, b]) ** 2).sum()
        products[a, b] = products[b, a] = (x - mean[a, b]) @ (y - y.mean())
    return _Moments(n, mean, squares, products)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )
