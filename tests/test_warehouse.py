"""Tests that tables are published atomically, so readers never see a partial load."""

from contextlib import suppress
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardsift.errors import TargetError
from cardsift.session import (
    SHARED_FOLDER_SETTING,
    checkpointed,
    scratch,
    shared_folder,
    written,
)
from cardsift.sinks.warehouse import Mode, TableVersion, Warehouse
from tests.builders import (
    Interruption,
    make_df,
    inject_catalog_failure,
    inject_failure_once,
    values,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, list(pairs), "n int, part string")


def test_partition_overwrite_replaces_or_clears_listed_partitions_and_preserves_others(
    warehouse, rows
):
    special_chars = "it's a/b=c%20\\ d"
    table = warehouse.table("t", "part")
    table.replace(rows((1, special_chars), (2, "b"), (3, "c")))
    table.replace(rows((4, special_chars), (5, "d")), [special_chars, "b"])
    table.append(rows((6, special_chars), (7, "e")))
    assert values(table.read(), "n", "part") == [
        (3, "c"),
        (4, special_chars),
        (5, "d"),
        (6, special_chars),
        (7, "e"),
    ]


def test_append_does_not_restore_rows_from_dropped_partition(warehouse, rows):
    table = warehouse.table("t", "part")
    table.append(rows((1, "a")))
    table.replace(rows((2, "b")))
    table.append(rows((3, "a")))
    assert values(table.read(), "n") == [2, 3]


def test_append_does_not_expose_rows_from_interrupted_initial_load(
    warehouse, rows, monkeypatch
):
    table = warehouse.table("t", "part")
    inject_failure_once(monkeypatch, TableVersion, "add", after=True)
    with pytest.raises(Interruption):
        table.replace(rows((1, "a")))
    table.append(rows((2, "a")))
    assert values(table.read(), "n") == [2]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_or_unpublished_write_leaves_table_unchanged(
    warehouse, rows, partition_by
):
    table = warehouse.table("t", partition_by)
    table.replace(rows((1, "a"), (2, "b")))
    table.draft(rows((3, "a")))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            table.read().withColumn(
                "n", F.when(F.col("n") == 1, 9).otherwise(F.raise_error("made to fail"))
            )
        )
    assert values(table.read(), "n") == [1, 2]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_full_overwrite_can_change_schema_or_empty_table(warehouse, rows, partition_by):
    table = warehouse.table("t", partition_by)
    table.replace(rows((1, "a")))
    extra_column_df = table.read().withColumn("m", F.col("n") + 1)
    with pytest.raises(TargetError, match="Columns differ"):
        table.append(extra_column_df)
    table.replace(extra_column_df)
    assert values(table.read(), "n", "m") == [(1, 2)]
    assert table.replace(table.read().filter("n < 0")) == table.read().count() == 0


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_previous_versions_remain_readable_after_overwrite(
    warehouse, rows, partition_by
):
    table = warehouse.table("t", partition_by)
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(rows((2, "a")))
    table.append(rows((3, "a")))
    assert values(snapshot_df, "n") == [1]
    assert [values(table.read(version), "n") for version in table.versions()] == [
        [1],
        [2, 3],
    ]


@pytest.mark.parametrize(
    "write", ["replace", "replace some", "append", "patch", "widen"]
)
def test_write_is_atomic_when_any_catalog_statement_fails(
    spark, warehouse, rows, monkeypatch, write
):
    old_rows = [(1, "a"), (2, "b"), (3, "c")]
    new_rows = [(11, "a"), (12, "b"), (14, "d")]
    table = replace(warehouse.table("t", "part"), key=("part",))
    table.replace(rows(*old_rows))
    write_fn, expected_rows = {
        "replace": (lambda: table.replace(rows(*new_rows)), new_rows),
        "replace some": (
            lambda: table.replace(rows(*new_rows), []),
            old_rows[2:] + new_rows,
        ),
        "append": (lambda: table.append(rows(*new_rows)), old_rows + new_rows),
        "patch": (lambda: table.patch(rows(*new_rows)), old_rows[2:] + new_rows),
        "widen": (
            lambda: table.replace(rows(*new_rows).withColumn("m", F.lit(0))),
            new_rows,
        ),
    }[write]

    for fail_at in count(1):
        with monkeypatch.context() as mp, suppress(Interruption):
            inject_catalog_failure(mp, fail_at)
            write_fn()
            break
        assert values(spark.newSession().table(table.name), "n", "part") == old_rows
    assert (
        fail_at > 1
        and values(spark.newSession().table(table.name), "n", "part") == expected_rows
    )


def test_invalid_targets_fail_fast(spark, warehouse, rows, tmp_path):
    warehouse.table("t").replace(rows((1, "a")))
    spark.sql(f"CREATE VIEW {warehouse.qualified('v')} AS SELECT 1 AS n")
    (tmp_path / "file").touch()
    for invalid_call in (
        lambda: warehouse.table("t").check_usable(Mode.FAIL),
        lambda: warehouse.table("v").check_usable(),
        lambda: warehouse.table("t; DROP TABLE t"),
        lambda: Warehouse.open(spark, "blocked", str(tmp_path / "file" / "below")),
        lambda: Warehouse.open(spark, "forgotten", warehouse.folder),
    ):
        with pytest.raises(TargetError):
            invalid_call()


def test_checkpoint_is_written_to_configured_shared_directory(spark, warehouse):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(3))
    assert shared_folder(spark) == shared_dir and shared_dir in warehouse.folder
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_scratch_context_cleans_up_only_its_own_files(spark):
    materialized_df = written(spark.range(3))
    existing_dirs = set(Path(shared_folder(spark)).glob("table-*"))
    with pytest.raises(Interruption), scratch(spark):
        assert written(materialized_df).count() == 3
        raise Interruption
    assert (
        set(Path(shared_folder(spark)).glob("table-*")) == existing_dirs
        and materialized_df.count() == 3
    )
