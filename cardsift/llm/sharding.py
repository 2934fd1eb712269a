"""Shard rows by weighted rendezvous hashing over regions, racks and shards, using only built-in DataFrame functions.

At each level of the tree, every child gets an exponential draw seeded by the row key and the child's name, divided by
its weight. The child with the lowest score is selected (CRUSH; Weil et al., 2006). Selection is thus proportional to
weight, and since draws are independent of siblings, rows move only into or out of subtrees whose weight has changed.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from math import isfinite
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.llm.columns import AliasedTable, deterministic_uniform
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import new_folder

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_NUMBER_BITS = 33
_N_LEVELS = 3


class Shard(NamedTuple):
    """A shard's location in the tree and its relative weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """A hierarchy of regions, racks and shards. The weight of a rack or region is the sum of its shard weights."""

    shards: Sequence[Shard]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not all(isfinite(weight) and weight >= 0 for weight in weights) or not any(
            weights
        ):
            raise ValueError(
                "Weights must be finite and not negative, and one at least must be positive"
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Every shard needs a number of its own")

    @classmethod
    def regular(
        cls, n_regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0."""
        shards_per_region = racks_per_region * shards_per_rack
        numbers = range(n_regions * shards_per_region)
        return cls(
            [
                Shard(
                    f"region-{n // shards_per_region}",
                    f"rack-{n // shards_per_rack}",
                    n,
                )
                for n in numbers
            ]
        )

    def grown(
        self, region: str | None = None, rack: str | None = None, weight: float = 1.0
    ) -> "ShardTree":
        """Return a copy of the tree with one additional shard.

        By default the shard goes in a new region, so no other weight changes and rows move only into the new shard.
        Adding it to an existing region raises that region's weight, and incoming rows are spread over all its shards.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            [
                *self.shards,
                Shard(
                    region or f"annex-{number}",
                    rack or f"annex-{number}",
                    number,
                    weight,
                ),
            ]
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for ``key``, which is cast to a string. Null is hashed like any other key."""
        template = "array<struct<name: string, weight: double, below: {}>>"
        schema = template.format(template.format(template.format("int")))
        level = F.from_json(
            F.lit(
                json.dumps(
                    _build_shard_tree(sorted(s for s in self.shards if s.weight))
                )
            ),
            schema,
        )

        def score_child(child: Column) -> Column:
            return (
                -F.log(deterministic_uniform(key.cast("string"), child["name"]))
                / child["weight"]
            )

        def select_subtree(children: Column) -> Column:
            scores = F.transform(
                children,
                lambda child, index: F.struct(score_child(child), index.alias("place")),
            )
            return F.get(children, F.array_min(scores)["place"])["below"]

        # Wrap the level in a single-element array so transform binds it to a variable and evaluates it only once.
        level = F.array(level)
        for _ in range(_N_LEVELS):
            level = F.transform(level, select_subtree)
        return level[0]


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str | None = None
) -> DataFrame:
    """Write ``docs`` as Parquet to the new directory ``path`` and return them as :func:`read_shards` would.

    The output is partitioned by shard, by default under the session's shared folder. The shard key is ``doc_id``, so
    rows with duplicate or null ids are co-located. Within a shard, rows are ordered pseudo-randomly by a hash of id and
    text. Range partitioning lets many tasks write each shard, even when duplicates of one row make up most of it.
    """
    path = path or new_folder(docs.sparkSession, "shards")
    aliased = AliasedTable(docs, "shard", "slot")
    df = aliased.rows(
        shard=tree.shard_of(F.col("doc_id")),
        order=F.xxhash64("doc_id", "text"),
        origin=F.spark_partition_id(),
    )
    sort_keys = ("shard", "order", aliased.column("doc_id"), "origin")
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    output_df = aliased.restored(
        sorted_df.withColumn("slot", F.monotonically_increasing_id())
    )
    output_df.write.partitionBy("shard").parquet(path)
    return _renumber_slots(
        docs.sparkSession.read.schema(output_df.schema).parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by :func:`write_shards`, with their ``shard`` and zero-based ``slot`` within it."""
    return _renumber_slots(spark.read.parquet(path))


def _renumber_slots(stored_df: DataFrame) -> DataFrame:
    """Make slots contiguous within each shard. Stored slots are increasing but have gaps between write tasks."""
    aliased = AliasedTable(stored_df, "shard", "slot")
    df = aliased.rows(
        shard=F.col("shard"),
        slot=F.col("slot"),
        task=F.shiftright("slot", _ROW_NUMBER_BITS),
    )
    task_ranges = df.groupBy("shard", "task").agg(
        F.count("*").alias("length"), F.min("slot").alias("first")
    )
    start_offset = F.sum("length").over(
        Window.partitionBy("shard").orderBy("task")
    ) - F.col("length")
    shifts = Measured.of(
        task_ranges.select(
            "shard", "task", (start_offset - F.col("first")).alias("shift")
        )
    )
    shifted_df = join_lookup(df, shifts, ["shard", "task"], "inner").withColumn(
        "slot", F.col("slot") + F.col("shift")
    )
    return aliased.restored(shifted_df)


def _build_shard_tree(shards: list[Shard], depth: int = 1) -> list[dict]:
    """Recursively build the tree nodes at ``depth``, naming each by its full path."""
    children = (
        (path, list(group))
        for path, group in groupby(shards, lambda shard: shard[:depth])
    )
    return [
        {
            "name": json.dumps(path),
            "weight": float(sum(shard.weight for shard in group)),
            "below": (
                group[0].number
                if depth == _N_LEVELS
                else _build_shard_tree(group, depth + 1)
            ),
        }
        for path, group in children
    ]
