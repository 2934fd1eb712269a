"""Range partitioning of a sort order into slices of roughly equal size.

A window over a card network, a high-volume card or the full history would run in a single task. Partitioning the
window by slice avoids this regardless of key skew: boundaries are sampled from the data, so a network or timestamp
with a third of the rows gets a third of the slices. Sampling affects only the boundaries, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import JSON_TIMESTAMP_OPTIONS
from cardsift.session import get_shuffle_partitions

MAX_SLICES = 32_768

# The sample is sorted in a single task, so its size is capped regardless of the row count.
_SAMPLES_PER_SLICE = 128
_MAX_SAMPLES = 1_000_000
# Slices smaller than this share a task.
_MIN_ROWS_PER_TASK = 5000
# Adaptive execution cannot split a window partition, so the slice count must scale with the row count.
_ROWS_PER_SLICE = 2_000_000


@dataclass(frozen=True)
class Slices:
    """Contiguous ranges of an ascending sort key. ``cuts[i]`` is slice ``i``'s inclusive upper bound, as JSON."""

    order: tuple[str, ...]
    key_type: str
    cuts: tuple[str, ...]
    n_tasks: int

    @classmethod
    def of(
        cls, rows: DataFrame, order: Sequence[str], n_slices: int | None = None
    ) -> "Slices":
        """Sample boundaries from ``rows``. Slices default to two million rows, or fewer to use all shuffle partitions."""
        n_rows = max(rows.count(), 1)
        n_slices = min(
            n_slices
            or max(
                get_shuffle_partitions(rows.sparkSession),
                ceil(n_rows / _ROWS_PER_SLICE),
            ),
            MAX_SLICES,
        )
        n_samples = min(n_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES, n_rows)

        sample = (
            rows.select(*order)
            .sample(n_samples / n_rows, seed=0)
            .select(F.struct(*order).alias("key"))
        )
        is_boundary = f"(place + 1L) * {n_slices} % size(keys) < {n_slices} AND place + 1 < size(keys)"
        boundary_rows = (
            sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
            .selectExpr(f"explode(filter(keys, (key, place) -> {is_boundary})) AS key")
            .select(F.to_json("key", JSON_TIMESTAMP_OPTIONS))
            .collect()
        )
        boundaries = tuple(dict.fromkeys(boundary for (boundary,) in boundary_rows))
        n_tasks = min(len(boundaries) + 1, ceil(n_rows / _MIN_ROWS_PER_TASK))
        return cls(
            tuple(order),
            sample.schema["key"].dataType.simpleString(),
            boundaries,
            n_tasks,
        )

    def numbered(
        self, rows: DataFrame, slice_col: str, **overrides: Column
    ) -> DataFrame:
        """Add each row's slice ID as ``slice_col``. ``overrides`` replace sort key columns for the lookup.

        Uses a binary search with one projection per step, which keeps it within whole-stage codegen.
        """
        key = F.struct(
            *(
                overrides.get(column, F.col(column)).alias(column)
                for column in self.order
            )
        )
        rows = rows.withColumns({"_key": key, "_node": F.lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoint = F.get(
                self._literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)]), "_node"
            )
            rows = rows.withColumn(
                "_node",
                F.col("_node") * 2 + F.when(midpoint < F.col("_key"), 1).otherwise(0),
            )
        # The explode blocks predicate pushdown; a pushed-down filter would double in size at each projection.
        return rows.withColumn(slice_col, F.explode(F.array("_node"))).drop(
            "_key", "_node"
        )

    def spread(self, rows: DataFrame, slice_col: str) -> DataFrame:
        """Repartition by the slice ID in ``slice_col``, so a per-slice window needs no further shuffle."""
        return rows.repartitionById(self.n_tasks, F.col(slice_col))

    def end_of(self, slice_id: Column | str) -> Column:
        """Return a slice's inclusive upper bound, or null for the last slice."""
        return F.get(self._literal(self.cuts), slice_id)

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            f"array<{self.key_type}>",
            JSON_TIMESTAMP_OPTIONS,
        )
