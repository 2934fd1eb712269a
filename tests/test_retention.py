"""Tests for expiring superseded table versions."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from cardsift.folders import ManagedFolders
from cardsift.plans.retention import clear_up
from cardsift.sinks.warehouse import Table, Warehouse
from tests.builders import (
    Interruption,
    make_df,
    inject_catalog_failure,
    inject_failure_once,
    values,
)

COLUMNS = "n int, part string"


@pytest.fixture
def table(spark, warehouse) -> Table:
    """Create a table with three versions from July. All share partition c, and versions 2 and 3 share partition b."""
    table = warehouse.table("t", "part")
    for day, rows in {
        1: [(1, "a"), (2, "b"), (3, "c")],
        2: [(4, "a"), (5, "b")],
        20: [(6, "a")],
    }.items():
        replace(table, load_date=date(2018, 7, day)).replace(
            make_df(spark, rows, COLUMNS), []
        )
    return table


def read_values_by_version(table: Table) -> dict[int, list[int]]:
    return {
        version.number: values(table.read(version), "n") for version in table.versions()
    }


def get_parquet_size_bytes(table: Table) -> int:
    return sum(
        path.stat().st_size
        for path in Path(table.folder.removeprefix("file:")).rglob("*.parquet")
    )


def test_cleanup_removes_only_unreferenced_data_and_is_idempotent(table):
    size_before = get_parquet_size_bytes(table)
    assert clear_up(table, 30, date(2018, 8, 1)).details["expired_versions"] == []
    details = clear_up(table, 30, date(2018, 8, 2)).details
    assert (details["expired_versions"], len(details["removed"])) == ([1], 2)
    assert details["bytes_freed"] == size_before - get_parquet_size_bytes(table) > 0
    assert read_values_by_version(table) == {2: [3, 4, 5], 3: [3, 5, 6]}
    assert not any(clear_up(table, 30, date(2018, 8, 2)).details.values())

    assert len(clear_up(table, 0).details["removed"]) == 1
    assert read_values_by_version(table) == {3: [3, 5, 6]}


def test_cleanup_preserves_draft_and_unpublished_version_of_running_load(
    spark, table, monkeypatch
):
    draft = table.draft(make_df(spark, [(7, "b")], COLUMNS))
    with monkeypatch.context() as mp, pytest.raises(Interruption):
        inject_catalog_failure(mp, 4)
        table.publish(draft, [])
    assert [version.number for version in table.known_versions()] == [1, 2, 3, 4]
    assert clear_up(table, 0, date.max).details["expired_versions"] == [1, 2]
    table.publish(draft, [])
    assert read_values_by_version(table) == {3: [3, 5, 6], 4: [3, 6, 7]}


def test_interrupted_cleanup_leaves_retained_versions_intact_and_can_resume(
    table, monkeypatch
):
    inject_failure_once(monkeypatch, ManagedFolders, "remove", after=True)
    with pytest.raises(Interruption):
        clear_up(table, 30, date(2018, 8, 10))
    assert read_values_by_version(table) == {2: [3, 4, 5], 3: [3, 5, 6]}
    assert len(clear_up(table, 30, date(2018, 8, 10)).details["removed"]) == 1
    assert table.known_versions() == table.versions()


def test_cleanup_reports_but_does_not_delete_directories_from_previous_run(
    spark, warehouse, table
):
    reopened_table = Warehouse.open(spark, warehouse.database, warehouse.folder).table(
        "t"
    )
    size_before = get_parquet_size_bytes(table)
    reports = [
        clear_up(reopened_table, 30, date(2018, 8, 10)).details for _ in range(2)
    ]
    assert [(len(report["removable"]), report["removed"]) for report in reports] == [
        (2, [])
    ] * 2
    assert get_parquet_size_bytes(table) == size_before and read_values_by_version(
        table
    ).keys() == {2, 3}
    assert (
        clear_up(table, 30, date(2018, 8, 10)).details["removed"]
        == reports[0]["removable"]
    )
