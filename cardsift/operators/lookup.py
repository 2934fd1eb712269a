"""Skew-aware joins between a large table and a lookup table with one row per join key."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cardsift.functions.text import quoted_name
from cardsift.session import checkpointed, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000

# Per-row overhead of a broadcast table, in addition to the column values.
_ROW_OVERHEAD_BYTES = 40
# Sample fraction and minimum sampled count for hot key detection. Rarer keys cannot overload a task.
_SAMPLED_SHARE = 0.01
_MIN_SIGHTINGS = 20


class Measured(NamedTuple):
    """A DataFrame materialized in shared storage, with its size statistics."""

    rows: DataFrame
    n_rows: int
    is_small: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed
    ) -> "Measured":
        """Materialize ``rows`` with ``keep`` and collect size metrics in the same job."""
        observation = Observation()
        row_bytes = sum(
            _estimate_bytes(F.col(quoted_name(field.name)), field.dataType)
            for field in rows.schema
        )
        materialized = keep(
            rows.observe(
                observation,
                F.count("*").alias("rows"),
                F.sum(F.lit(row_bytes)).alias("bytes"),
            )
        )
        metrics = observation.get
        return cls(
            materialized,
            metrics["rows"],
            fits_broadcast(metrics["rows"], metrics["bytes"] or 0),
        )

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def fits_broadcast(n_rows: int, n_bytes: int) -> bool:
    """Return whether ``n_rows`` rows, with values totaling ``n_bytes``, fit within the broadcast limit."""
    return n_rows * _ROW_OVERHEAD_BYTES + n_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame | Measured, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size that is unique on ``key``. Key types must match on both sides.

    A lookup measured as small is broadcast. Otherwise only the lookup rows for hot keys (at most ``MAX_HOT_KEYS``)
    are broadcast, subject to the same size check, so rows with those keys are not shuffled. The remaining rows use a
    regular join with no skewed keys. Spark's adaptive skew join is not a substitute, because it does not apply to
    joins adjacent to an aggregation.
    """
    key = list(key)
    if isinstance(lookup, Measured):
        return (
            rows.join(lookup.hinted, key, how)
            if lookup.is_small
            else join_lookup(rows, lookup.rows, key, how)
        )
    hot_hashes = _hot_key_hashes(rows, key)
    if not hot_hashes:
        return rows.join(lookup, key, how)
    is_hot = F.xxhash64(*key).isin(hot_hashes)
    hot_lookup = Measured.of(lookup.filter(is_hot).dropna(subset=key))
    return (
        rows.filter(~is_hot)
        .join(lookup, key, how)
        .unionByName(rows.filter(is_hot).join(hot_lookup.hinted, key, how))
    )


def join_group_metrics(
    rows: DataFrame, metrics: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Join each row to its group's ``metrics``, using null-safe equality on the group columns."""
    lookup = Measured.of(metrics.withColumn("_group", F.struct(*group)).drop(*group))
    return join_lookup(
        rows.withColumn("_group", F.struct(*group)), lookup, ["_group"], "inner"
    ).drop("_group")


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune ``table`` before a join with ``batch``, so a small batch never triggers a full-table shuffle.

    The scan is limited to the batch's range of the first key column, which must be an integer. If the batch's keys
    are small enough to broadcast, a semi join also filters the table map-side.
    """
    batch_keys = Measured.of(batch.select(*key))
    pruned = table.filter(
        F.col(key[0]).between(
            *batch_keys.rows.agg(F.min(key[0]), F.max(key[0])).first()
        )
    )
    return (
        pruned.join(batch_keys.hinted, list(key), "left_semi")
        if batch_keys.is_small
        else pruned
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return 16 + sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        return 16 + F.coalesce(
            F.aggregate(
                value,
                F.lit(0),
                lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
            ),
            F.lit(0),
        )
    if isinstance(kind, StringType | BinaryType):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    return 8


def _hot_key_hashes(rows: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill more than a quarter of an average shuffle partition.

    Frequencies are estimated from a sample, which affects only the join strategy, never the result.
    """
    hashes = (
        rows.select(*key)
        .sample(_SAMPLED_SHARE, seed=0)
        .select(F.xxhash64(*key).alias("hash"))
    )
    frequent_hashes = (
        hashes.rollup("hash").count().filter(F.col("count") >= _MIN_SIGHTINGS)
    )
    counts = dict(
        frequent_hashes.orderBy(F.desc("count"), "hash")
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    samples_per_partition = counts.pop(None, 0) / get_shuffle_partitions(
        rows.sparkSession
    )
    return [
        key_hash
        for key_hash, count in counts.items()
        if count > samples_per_partition / 4
    ]
