"""Compact block storage for labelled cases, which training scans dozens of times.

Blocks are dictionary-encoded: each stores its distinct traits once, and cases reference them by index. This takes two
bytes per trait of a case, versus twelve in a sparse vector, and lets models with different vocabularies share blocks.
"""

import sys
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import is_fraud
from cardsift.models.features import NO_TRAIT, select_features, hash_to_slot, traits_sql
from cardsift.session import checkpointed, configured

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_CASES = 4096
# Batches should be large enough to fill their blocks even after being split by period.
_LARGE_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": str(8 * _BLOCK_CASES)
}


class Weights(NamedTuple):
    """Model weights with ``slots`` sorted ascending. A case's fraud log odds are ``intercept`` plus its slots' ``values``."""

    slots: np.ndarray
    values: np.ndarray
    intercept: float


class Block:
    """One row of :func:`build_case_blocks` output, deserialized within a task."""

    COLUMNS = ("period", "slots", "codes", "lengths", "labels")

    def __init__(
        self, period: int, slots: ArrayLike, codes: bytes, lengths: bytes, labels: bytes
    ):
        self.period = period
        self._slots = np.asarray(slots, np.int32)
        self._codes = np.frombuffer(codes, np.min_scalar_type(len(slots)))
        self._lengths = np.frombuffer(lengths, np.uint16)
        self._labels = np.frombuffer(labels, bool)

    def scores(self, weights: Weights) -> np.ndarray:
        """Return the fraud probability of each case."""
        return _sigmoid(self._log_odds(weights, self._places_in(weights), self._codes))

    def loss_sums(self, weights: Weights) -> np.ndarray:
        """Return the weight gradients, intercept gradient and log loss, in that order, each summed over the cases."""
        weight_indices = self._places_in(weights)
        codes = self._codes.astype(np.intp)
        log_odds = self._log_odds(weights, weight_indices, codes)
        errors = _sigmoid(log_odds) - self._labels
        sums = np.bincount(
            weight_indices,
            np.bincount(codes, np.repeat(errors, self._lengths)),
            len(weights.slots) + 2,
        )
        sums[-2:] = (
            errors.sum(),
            _softplus(np.where(self._labels, -log_odds, log_odds)).sum(),
        )
        return sums

    def _places_in(self, weights: Weights) -> np.ndarray:
        """Return the index of each trait's weight, or ``len(weights.slots)`` if the trait has none."""
        indices = np.searchsorted(weights.slots, self._slots)
        return np.where(
            np.append(weights.slots, 0)[indices] == self._slots,
            indices,
            len(weights.slots),
        )

    def _log_odds(
        self, weights: Weights, weight_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        starts = np.cumsum(self._lengths, dtype=np.intp) - self._lengths
        return (
            np.add.reduceat(
                np.append(weights.values, 0.0)[weight_indices].take(codes), starts
            )
            + weights.intercept
        )


def build_case_blocks(
    cases: DataFrame, period: Column, *passthrough_columns: Column | str
) -> DataFrame:
    """Pack ``cases`` into checkpointed blocks in a single scan. Each block covers one integer ``period``.

    In addition to ``Block.COLUMNS``, each block has ``n_cases``, ``n_fraud``, per-slot ``counts``, and a ``carried``
    array holding the ``passthrough_columns`` of its cases.
    """
    encoded_df = cases.select(
        period.alias("period"),
        F.expr(traits_sql(select_features(cases.columns))).alias("traits"),
        F.struct(
            F.coalesce(is_fraud(), F.lit(False)).alias("label"), *passthrough_columns
        ).alias("carried"),
    )
    schema = f"""period int, n_cases long, n_fraud long, traits array<int>, counts array<long>, codes binary,
        lengths binary, labels binary, carried array<{encoded_df.schema["carried"].dataType.simpleString()}>"""
    slots = F.transform(
        "traits",
        lambda trait: F.when(trait != NO_TRAIT, hash_to_slot(trait)).otherwise(-1),
    )
    with configured(cases.sparkSession, _LARGE_BATCH_CONFIG):
        return checkpointed(
            encoded_df.mapInArrow(_pack_blocks, schema)
            .withColumn("slots", slots)
            .drop("traits")
        )


def score_blocks(blocks: DataFrame, models: Mapping[int, Weights]) -> DataFrame:
    """Return each case's passthrough columns and ``score`` from its period's model, skipping periods without one."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = Block(*(batch[name][row].as_py() for name in Block.COLUMNS))
                scores = block.scores(models[block.period])
                yield pa.record_batch(
                    {"carried": batch["carried"][row].values, "score": scores}
                )

    schema = f"carried {blocks.schema['carried'].dataType.elementType.simpleString()}, score double"
    blocks_to_score = blocks.filter(F.col("period").isin(list(models))).select(
        *Block.COLUMNS, "carried"
    )
    return (
        blocks_to_score.mapInArrow(score_batches, schema)
        .select("carried.*", "score")
        .drop("label")
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        periods = batch["period"].to_numpy()
        for period in np.unique(periods):
            row_indices = np.flatnonzero(periods == period)
            for start in range(0, len(row_indices), _BLOCK_CASES):
                yield _build_block(
                    batch.take(row_indices[start : start + _BLOCK_CASES])
                )


def _build_block(cases: pa.RecordBatch) -> pa.RecordBatch:
    traits = cases["traits"].flatten().to_numpy().reshape(len(cases), -1)
    keep_mask = traits != NO_TRAIT
    # The per-case sum (np.add.reduceat) needs at least one code per case, even if it only encodes NO_TRAIT.
    keep_mask[:, 0] = True
    encoded = pa.array(traits[keep_mask]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    labels = cases["carried"].field("label").to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "period": cases["period"][:1],
            "n_cases": [len(cases)],
            "n_fraud": [int(labels.sum())],
            "traits": _to_single_list_array(encoded.dictionary),
            "counts": _to_single_list_array(pa.array(np.bincount(codes))),
            "codes": [
                codes.astype(np.min_scalar_type(len(encoded.dictionary))).tobytes()
            ],
            "lengths": [keep_mask.sum(axis=1, dtype=np.uint16).tobytes()],
            "labels": [labels.tobytes()],
            "carried": _to_single_list_array(cases["carried"]),
        }
    )


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.abs(values)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
