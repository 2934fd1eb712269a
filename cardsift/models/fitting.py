"""Fit scorecards on blocks of cases. Executors aggregate losses and gradients for all models in shared passes."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil, inf, log
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.errors import SourceError
from cardsift.models.case_blocks import Block, Weights
from cardsift.models.descent import minimize_lbfgs

# Minimum support for a bin to get a weight, as both a count and a share of cases. Caps each feature at 500 weights.
_MIN_TRAIT_CASES = 30
_MIN_TRAIT_SHARE = 0.002
# The L2 penalty acts as a prior of this many cases, so it shrinks with more data; the floor keeps the fit well-posed.
_PRIOR_CASES = 1500
_MIN_PENALTY = 0.005
_TOLERANCE = 1e-4
_MAX_STEPS = 50
# Bounds on cases per task. Within them, the data is partitioned across all cores.
_MIN_TASK_CASES = 100_000
_MAX_TASK_CASES = 4_000_000


class Past(NamedTuple):
    """A training window covering all periods before ``period``, with its case and fraud counts."""

    period: int
    n_cases: int
    n_fraud: int

    @classmethod
    def before(
        cls, period: int, counts_by_period: Mapping[int, Sequence[int]]
    ) -> "Past":
        """Build the training window for ``period`` from the output of :func:`count_cases_by_period`."""
        prior_counts = [
            counts
            for period_id, counts in counts_by_period.items()
            if period_id < period
        ]
        return cls(
            period,
            sum(n_cases for n_cases, _ in prior_counts),
            sum(n_fraud for _, n_fraud in prior_counts),
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_fraud < self.n_cases


def count_cases_by_period(blocks: DataFrame) -> dict[int, Sequence[int]]:
    """Return the case and fraud counts for each non-empty period."""
    return {
        period: counts
        for period, *counts in blocks.groupBy("period")
        .sum("n_cases", "n_fraud")
        .collect()
    }


def fit_weights(blocks: DataFrame, windows: Sequence[Past]) -> dict[int, Weights]:
    """Fit an L2-regularised logistic regression on each training window's frequent bins; return weights by period."""
    if not all(window.n_cases for window in windows):
        raise SourceError("There are no cases to learn from")
    if not windows:
        return {}
    fits = [
        _FitState(window, *frequent)
        for window, frequent in zip(windows, _find_frequent_slots(blocks, windows))
    ]
    with _cache_training_blocks(blocks, max(windows)) as blocks_rdd:
        while active_fits := [fit for fit in fits if not fit.is_done]:
            sums = _loss_sums(
                blocks_rdd, {fit.past.period: fit.weights for fit in active_fits}
            )
            for fit in active_fits:
                fit.advance(sums[fit.past.period])
    return {fit.past.period: fit.weights for fit in fits}


class _FitState:
    """Training state for one model. The optimiser and penalty use standardised features, with the intercept last."""

    def __init__(self, past: Past, slots: np.ndarray, counts: np.ndarray):
        self.past = past
        self.is_done = not past.has_both_labels
        self._slots = slots
        self._shares = counts / past.n_cases
        variances = np.maximum(
            self._shares * (past.n_cases - counts) / max(past.n_cases - 1, 1), 0
        )
        self._scales = np.divide(
            1, np.sqrt(variances), out=np.zeros(len(slots)), where=variances > 0
        )
        self._penalty = max(_PRIOR_CASES / past.n_cases, _MIN_PENALTY)
        if self.is_done:
            self._point = np.append(np.zeros(len(slots)), inf if past.n_fraud else -inf)
        else:
            initial_point = np.append(
                np.zeros(len(slots)), log(past.n_fraud / (past.n_cases - past.n_fraud))
            )
            self._descent = minimize_lbfgs(initial_point, _TOLERANCE, _MAX_STEPS)
            self._point = next(self._descent)

    @property
    def weights(self) -> Weights:
        """The next weights to evaluate, or the final weights once training is done."""
        coefficients = self._point[:-1] * self._scales
        return Weights(
            self._slots,
            coefficients,
            float(self._point[-1] - coefficients @ self._shares),
        )

    def advance(self, sums: np.ndarray) -> None:
        """Advance the optimiser, given :meth:`Block.loss_sums` over all training cases at the current weights."""
        means = sums / self.past.n_cases
        scaled_weights = self._point[:-1]
        gradient = (
            means[:-2] - means[-2] * self._shares
        ) * self._scales + self._penalty * scaled_weights
        loss = means[-1] + self._penalty / 2 * (scaled_weights @ scaled_weights)
        try:
            self._point = self._descent.send((loss, np.append(gradient, means[-2])))
        except StopIteration as stop:
            self._point, self.is_done = stop.value, True


def _find_frequent_slots(
    blocks: DataFrame, windows: Sequence[Past]
) -> list[np.ndarray]:
    """Return a two-row array per training window: its frequent slots in ascending order, and their case counts."""
    slots_df = blocks.select(
        "period", F.inline(F.arrays_zip("slots", "counts"))
    ).filter("slots >= 0")
    counts = F.array(
        *(F.sum(F.when(F.col("period") < w.period, F.col("counts"))) for w in windows)
    )
    min_counts = [
        float(max(min(_MIN_TRAIT_CASES, w.n_cases / 8), _MIN_TRAIT_SHARE * w.n_cases))
        for w in windows
    ]
    frequent_df = (
        slots_df.groupBy("slots")
        .agg(counts.alias("counts"))
        .select(F.posexplode("counts").alias("past", "count"), "slots")
        .filter(F.col("count") >= F.get(F.lit(min_counts), "past"))
    )
    slot_counts = np.array(
        sorted(frequent_df.select("past", "slots", "count").collect()), np.int64
    ).reshape(-1, 3)
    return [
        slot_counts[slot_counts[:, 0] == index, 1:].T for index in range(len(windows))
    ]


@contextmanager
def _cache_training_blocks(blocks: DataFrame, past: Past) -> Iterator[RDD]:
    """Cache a training window's blocks as an RDD to avoid converting rows on every pass."""
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        ceil(past.n_cases / _MIN_TASK_CASES),
        n_cores * ceil(past.n_cases / n_cores / _MAX_TASK_CASES),
    )
    df = (
        blocks.filter(F.col("period") < past.period)
        .select(*Block.COLUMNS)
        .repartition(n_tasks)
    )
    blocks_rdd = df.rdd.map(
        lambda row: (
            row.period,
            np.array(row.slots, np.int32),
            row.codes,
            row.lengths,
            row.labels,
        )
    )
    try:
        yield blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks_rdd.unpersist()


def _loss_sums(kept: RDD, models: Mapping[int, Weights]) -> dict[int, np.ndarray]:
    """Sum losses and gradients in one pass. Each cached block contributes to the models of all later periods."""

    def evaluate_block(row: tuple) -> list:
        block = Block(*row)
        return [
            block.loss_sums(weights) if block.period < period else 0
            for period, weights in models.items()
        ]

    return dict(
        zip(
            models,
            kept.map(evaluate_block).reduce(
                lambda acc, sums: [a + b for a, b in zip(acc, sums)]
            ),
        )
    )
