"""Tests for sharding with a weighted hash tree."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardsift.llm.sharding import Shard, ShardTree, read_shards, write_shards
from cardsift.session import configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    with_clashing_columns,
)

TREE = ShardTree.regular(3, 2, 4)
N_KEYS = 60_000


def count_shard_reassignments(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> dict[tuple[int, int], int]:
    assignments_df = (
        spark.range(N_KEYS)
        .select(old_tree.shard_of(F.col("id")), new_tree.shard_of(F.col("id")))
        .toDF("old", "new")
    )
    return {
        (old, new): count
        for old, new, count in assignments_df.where("old != new")
        .groupBy("old", "new")
        .count()
        .collect()
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    shards = [
        Shard("a", "r", 0, 1),
        Shard("a", "r", 1, 3),
        Shard("a", "s", 2, 2),
        Shard("b", "r", 3, 4),
    ]
    tree = ShardTree([*shards, Shard("c", "r", 4, 0)])
    shard_sizes = dict(
        spark.range(N_KEYS).groupBy(tree.shard_of(F.col("id"))).count().collect()
    )
    assert shard_sizes == pytest.approx(
        {shard.number: N_KEYS * shard.weight / 10 for shard in shards}, rel=0.05
    )


@pytest.mark.parametrize(
    "tree", [ShardTree.regular(1, 1, 1), TREE, TREE.grown().grown()]
)
def test_adding_shard_reassigns_only_its_share_of_keys(spark, tree):
    reassignments = count_shard_reassignments(spark, tree, tree.grown())
    n_shards = len(tree.shards)
    assert reassignments.keys() == {(old, n_shards) for old in range(n_shards)}
    assert sum(reassignments.values()) == pytest.approx(
        N_KEYS / (n_shards + 1), rel=0.08
    )


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    def reweight_tree(weights: dict[int, float]) -> ShardTree:
        return ShardTree(
            [
                shard._replace(weight=weights.get(shard.number, 1.0))
                for shard in TREE.shards
            ]
        )

    assert count_shard_reassignments(
        spark, TREE, reweight_tree({0: 1.5, 1: 0.5})
    ).keys() <= {(a, b) for a in range(4) for b in range(4)}
    assert (
        max(
            max(shard_pair)
            for shard_pair in count_shard_reassignments(
                spark, TREE, reweight_tree({0: 1.5, 4: 0.5})
            )
        )
        < 8
    )
    assert {
        new
        for _, new in count_shard_reassignments(
            spark, TREE, TREE.grown("region-0", "rack-0")
        )
    } <= {*range(8), 24}


def test_slots_are_contiguous_and_skewed_shard_is_written_by_multiple_tasks(
    spark, tmp_path
):
    docs = spark.range(0, 9000, 1, 12).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "'same' AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        written_rows = write_shards(docs, TREE, str(tmp_path / "shards")).collect()
    slots = defaultdict(list)
    for row in written_rows:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert (
        len(
            list(
                (
                    tmp_path / f"shards/shard={max(slots, key=lambda s: len(slots[s]))}"
                ).glob("*.parquet")
            )
        )
        >= 3
    )
    reloaded_df = read_shards(spark, str(tmp_path / "shards")).select(
        *written_rows[0].asDict()
    )
    assert sorted(written_rows) == sorted(reloaded_df.collect())
    assert sorted(written_rows) == sorted(
        write_shards(docs.repartition(2), TREE).collect()
    )


def test_writes_edge_case_rows_and_clashing_columns_without_python_udfs(spark):
    rows = [(None, None), (None, "no id"), (3, "x"), *enumerate(EDGE_CASE_TEXTS)]
    sharded_df = write_shards(
        with_clashing_columns(documents(spark, rows)).withColumn("Shard", F.lit("old")),
        TREE,
    )
    assert Counter((row.doc_id, row.text) for row in sharded_df.collect()) == Counter(
        rows
    )
    assert sharded_df.where("shard BETWEEN 0 AND 23").select(
        "shard", "slot"
    ).distinct().count() == len(rows)
    assert_clashing_columns_preserved(sharded_df)
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows_and_invalid_tree_raises(spark):
    assert write_shards(documents(spark, []), TREE).collect() == []
    for shards in (
        [],
        [Shard("a", "r", 0, -1)],
        [Shard("a", "r", 0), Shard("b", "r", 0)],
    ):
        with pytest.raises(ValueError):
            ShardTree(shards)
