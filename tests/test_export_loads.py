"""Tests for loading CSV files from disk. The data is synthetic, and some files are deliberately corrupt."""

import json
import logging
from math import inf

import pytest

from cardsift.errors import SourceError
from cardsift.plans.file_loads import load_delivered_files
from cardsift.session import configured
from cardsift.sinks.warehouse import Table
from cardsift.sources.delivered_files import read_delivered_files
from cardsift.sources.validation import validate_source
from tests.builders import Interruption, inject_failure_once, values

HEADER = "TransactionID,TransactionDT,TransactionAmt,isFraud"


@pytest.fixture
def csv(tmp_path):
    def write(name: str, *lines: str) -> str:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write


def test_source_with_single_null_row_in_last_partition_is_not_empty(spark):
    partitioned_df = spark.range(30, numPartitions=30)
    null_exprs = ("int(NULL) AS a", "int(NULL) AS b")
    validate_source(partitioned_df.filter("id = 29").selectExpr(*null_exprs), ["a"])
    with pytest.raises(SourceError, match="no rows"):
        validate_source(partitioned_df.filter("id = 30").selectExpr(*null_exprs), ["a"])


def test_line_numbers_follow_file_order_across_partitions(spark, csv, tmp_path):
    csv("in/long file.csv", *map(str, range(1, 3001)))
    csv("in/empty.csv")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        files_df, lines_df = read_delivered_files(spark, str(tmp_path / "in"))
    assert files_df.count() == 2
    assert values(lines_df.join(files_df, "file_id"), "line_no", "line_text") == [
        (n, str(n)) for n in range(1, 3001)
    ]


def test_files_load_exactly_once_after_interruption_and_rejected_files_can_be_retried(
    spark, warehouse, csv, tmp_path, monkeypatch
):
    table = warehouse.table("transactions")
    run_log = warehouse.table("runs")

    def run_load():
        return load_delivered_files(
            *read_delivered_files(spark, str(tmp_path / "in")), table, run_log
        )

    csv("in/sound.csv", HEADER, "1,0,5,0", "1,0,5,0")
    csv("in/faulty.csv", HEADER, "2,0,5,0", "3,yesterday,5,0")
    inject_failure_once(monkeypatch, Table, "append", call=2)
    with pytest.raises(Interruption):
        run_load()
    assert run_load().details == {"files_loaded": 1, "files_refused": 1}
    assert values(table.read(), "transactionid") == [1, 1]

    csv("in/faulty.csv", HEADER, "2,0,5,0", "3,0,5,0")
    assert run_load().details == {"files_loaded": 1, "files_refused": 0}
    assert run_load().details == {"files_loaded": 0, "files_refused": 0}
    assert values(table.read(), "transactionid") == [1, 1, 2, 3]
    assert values(run_log.read(), "failure", "rows_loaded") == [
        (None, 2),
        (None, 2),
        ("bad_value", 0),
    ]
