"""Partition shingle sets into size-bounded blocks and compute their exact overlaps with probe sets."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import from_binary, concat_ranges, find_runs
from cardsift.llm.links import LINK_SUMMARY_SCHEMA, TileLinks
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import written

# Fixed cost, in shingles, added to each set's size. This also bounds the number of sets per block.
_SET_OVERHEAD = 64
_VISITING_BLOCKS_PER_TASK = 4
# Posting lists covering more than this fraction of a block's sets are stored as dense indicator rows.
_SKEW_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class SetBlocks:
    """Sets in blocks of about ``capacity`` shingles. ``members`` holds each set with its ``volume`` and ``block``."""

    members: DataFrame
    n_slots: int
    capacity: int

    @classmethod
    def of(cls, nodes: DataFrame, blocking_key: Column, capacity: int) -> "SetBlocks":
        """Hash-partition ``nodes`` into slots by ``blocking_key``, splitting oversized slots into several blocks."""
        nodes = nodes.withColumn("volume", F.col("n_shared") + _SET_OVERHEAD)
        n_slots = max(ceil((nodes.agg(F.sum("volume")).first()[0] or 0) / capacity), 1)
        slots = nodes.withColumn(
            "slot", F.pmod(F.xxhash64(blocking_key), F.lit(n_slots))
        )
        with_split_counts = join_lookup(
            slots, _count_splits_per_key(slots, "slot", 2 * capacity), ["slot"], "inner"
        )
        block = F.col("slot") + n_slots * F.pmod(F.xxhash64("node"), "n_parts")
        return cls(
            with_split_counts.withColumn("block", block).drop("n_parts"),
            n_slots,
            capacity,
        )

    def links(
        self, probes: DataFrame, threshold: Fraction, both_ways: bool = False
    ) -> DataFrame:
        """Compare each ``node`` in ``probes`` with the sets in its target ``block`` and summarise the links found.

        Two sets are linked if their Jaccard similarity is at least ``threshold``. Unless ``both_ways`` is set, a probe
        only matches sets that precede it in (size, node) order, so no pair is found twice. A block with many probes is
        replicated across several tasks.
        """
        probes = Measured.of(probes, keep=written)
        split_counts = _count_splits_per_key(
            probes.rows, "block", _VISITING_BLOCKS_PER_TASK * self.capacity
        )
        sets = self.members.select("block", "node", "weight", "n_shingles", "shared")
        build_sets = join_lookup(sets, split_counts, ["block"], "inner")
        build_sets = build_sets.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        probe_targets = join_lookup(
            probes.rows.drop("volume"), split_counts, ["block"], "inner"
        )
        probe_sets = sets.drop("block").join(
            F.broadcast(probe_targets) if probes.is_small else probe_targets, "node"
        )
        probe_sets = probe_sets.withColumn(
            "lane", F.pmod(F.xxhash64("node", "block"), "n_parts")
        )
        df = build_sets.withColumn("is_host", F.lit(True)).unionByName(
            probe_sets.withColumn("is_host", F.lit(False))
        )
        tiles = df.groupBy("block", "lane")
        return tiles.applyInArrow(
            lambda tile: _find_tile_links(tile, threshold, both_ways),
            LINK_SUMMARY_SCHEMA,
        )


def _count_splits_per_key(df: DataFrame, key: str, capacity: int) -> Measured:
    """Return the number of splits (``n_parts``) each ``key`` needs to keep the volume per split near ``capacity``."""
    return Measured.of(
        df.groupBy(key).agg(F.ceil(F.sum("volume") / capacity).alias("n_parts"))
    )


def _find_tile_links(tile: pa.Table, threshold: Fraction, both_ways: bool) -> pa.Table:
    build_sets = tile.filter(tile["is_host"])
    probe_sets = tile.filter(pc.invert(tile["is_host"]))
    index = _InvertedIndex(build_sets["shared"])
    links = TileLinks(probe_sets, build_sets)
    sizes = build_sets["n_shingles"].to_numpy()
    nodes = build_sets["node"].to_numpy()
    shingles, offsets = from_binary(probe_sets["shared"], np.uint64)
    list_indices = index.places_of(shingles)
    for row, (size, node) in enumerate(
        zip(probe_sets["n_shingles"].to_pylist(), probe_sets["node"].to_pylist())
    ):
        overlaps = index.overlaps(list_indices[offsets[row] : offsets[row + 1]])
        is_similar = (
            overlaps * threshold.denominator
            >= (size + sizes - overlaps) * threshold.numerator
        )
        is_eligible = (
            nodes != node
            if both_ways
            else (sizes < size) | ((sizes == size) & (nodes < node))
        )
        links.add(row, np.flatnonzero(is_similar & is_eligible))
    return links.summary()


class _InvertedIndex:
    """Maps each shingle in a block to a posting list of the sets that contain it."""

    def __init__(self, packed_sets: pa.ChunkedArray):
        shingles, offsets = from_binary(packed_sets, np.uint64)
        order = np.argsort(shingles)
        self._n_sets = len(packed_sets)
        self._owners = np.repeat(np.arange(self._n_sets), np.diff(offsets))[order]
        self._shingles, self._starts = find_runs(shingles[order])
        self._lengths = np.diff(self._starts)

        dense_lists = np.flatnonzero(self._lengths > _SKEW_THRESHOLD * self._n_sets)
        self._flag_rows = np.full(len(self._shingles), -1)
        self._flag_rows[dense_lists] = np.arange(len(dense_lists))
        self._flags = np.zeros((len(dense_lists), self._n_sets), np.uint8)
        self._flags[
            np.repeat(np.arange(len(dense_lists)), self._lengths[dense_lists]),
            self._entries(dense_lists),
        ] = 1

    def places_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's posting list index, or -1 if it is not indexed."""
        return (
            pc.index_in(pa.array(shingles), pa.array(self._shingles))
            .fill_null(-1)
            .to_numpy()
        )

    def overlaps(self, list_indices: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each set."""
        list_indices = list_indices[list_indices >= 0]
        flag_rows = self._flag_rows[list_indices]
        sparse_counts = np.bincount(
            self._entries(list_indices[flag_rows < 0]), minlength=self._n_sets
        )
        return sparse_counts + self._flags[flag_rows[flag_rows >= 0]].sum(
            axis=0, dtype=np.int32
        )

    def _entries(self, list_indices: np.ndarray) -> np.ndarray:
        return self._owners[
            concat_ranges(self._starts[list_indices], self._lengths[list_indices])
        ]
