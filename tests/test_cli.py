"""End-to-end CLI tests, from CSV ingestion to reports. All payment data is synthetic."""

import json

import pytest

from cardsift.cli import main
from cardsift.plans.run_report import job_history
from cardsift.registry import FACT_REPORTS, named_queries
from tests.builders import values


@pytest.fixture
def cardsift(warehouse, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its exit code and stdout."""

    def run(*args):
        timezone_conf = f"spark.sql.session.timeZone={warehouse.spark.conf.get('spark.sql.session.timeZone')}"
        common_args = [
            "--warehouse",
            warehouse.folder,
            "--database",
            warehouse.database,
            "--conf",
            timezone_conf,
        ]
        exit_code = main([*common_args, *map(str, args)])
        return exit_code, capsys.readouterr().out

    return run


def test_end_to_end_pipeline_from_csv_to_views(spark, warehouse, cardsift, tmp_path):
    header = "TransactionID,TransactionDT,TransactionAmt,isFraud"
    (tmp_path / "export.csv").write_text(
        f"{header}\n1,0,0.01,0\n2,5,0.02,0\n3,2678400,2000,0\n"
    )
    (tmp_path / "night.csv").write_text(
        f"record_id,received_at,{header}\n1,2018-06-01T00:00:00Z,3,2678400,2000,1\n"
    )

    exit_code, output = cardsift("load-export", tmp_path / "export.csv")
    assert (exit_code, json.loads(output)["rows_loaded"]) == (0, 3)
    assert cardsift("publish-views")[0] == 0
    assert cardsift("extend-audit", tmp_path / "night.csv")[0] == 0
    assert (
        json.loads(cardsift("nightly", tmp_path / "night.csv")[1])["details"]["updated"]
        == 1
    )
    assert json.loads(cardsift("queue-for-review")[1])["details"]["flagged"] == 1
    assert "100.00" in cardsift("month-stats", "2018-01-15")[1]
    assert "2000.00" in cardsift("refresh-stats")[1]
    assert (
        cardsift("compact")[0]
        == cardsift("readmit", tmp_path / "night.csv", "--unix-seconds")[0]
        == 0
    )
    assert (
        cardsift(
            "report", "running_fraud", "--limit", 2, "--output", tmp_path / "first"
        )[0]
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "first")), "transactionid") == [
        1,
        2,
    ]
    assert (
        cardsift(
            "audit", "--known-at", "2018-05-31T23:59", "--output", tmp_path / "before"
        )[0]
        == 0
    )
    assert values(spark.read.parquet(str(tmp_path / "before")), "isfraud") == [0, 0, 0]
    assert (
        "2000.00"
        in cardsift(
            "search", "--flag", 1, "--between", "2018-01-01", "2018-01-02", "--above", 5
        )[1]
    )

    # Each command is a separate run, so the replaced month partition is reported as removable but not deleted.
    cleanup_details = json.loads(cardsift("clear-up", "--as-of", "9999-01-01")[1])[
        "details"
    ]
    assert cleanup_details["removed"] == [] and cleanup_details["bytes_removable"] > 0

    summary_df = spark.table(warehouse.qualified("vw_fraud_summary"))
    assert [
        tuple(map(str, row)) for row in values(summary_df, *summary_df.columns)
    ] == [
        ("2017-12-01", "2", "0", "0.00", "0.02", "0.00"),
        ("2018-01-01", "1", "1", "100.00", "2000.00", "2000.00"),
    ]


@pytest.mark.parametrize("job", ["load-transactions", "nightly"])
def test_failed_job_prints_report_and_exits_with_code_one(cardsift, tmp_path, job):
    exit_code, output = cardsift(job, tmp_path / "absent.csv")
    assert (exit_code, json.loads(output)["status"]) == (1, "failed")
    assert "SourceError" in cardsift("history")[1]


def test_check_reports_whether_all_source_rows_are_valid(cardsift, tmp_path):
    (tmp_path / "july.csv").write_text(
        "TransactionID,TransactionDT,TransactionAmt\n1,18316800,5\n"
    )
    exit_code, output = cardsift("check", tmp_path / "july.csv")
    assert exit_code == 1 and "'transactiondt_range': 1" in output
    assert cardsift(
        "--period", "2018-07-01", "2018-08-01", "check", tmp_path / "july.csv"
    ) == (0, "")


def test_job_history_matches_printed_report(warehouse, cardsift, odd_dir):
    printed_report = json.loads(
        cardsift("append", f"{odd_dir}/transaction_feed.parquet")[1]
    )
    logged_report = job_history(warehouse).read().drop("logged_at").first().asDict()
    assert (
        logged_report | {"details": json.loads(logged_report["details"])}
        == printed_report
    )


def test_saved_model_scores_full_export(warehouse, cardsift, odd_dir, tmp_path):
    export_path = f"{odd_dir}/raw_transactions.parquet"
    assert (
        cardsift("train", tmp_path / "model", "2018-05-01", "--export", export_path)[0]
        == 0
    )
    assert (
        cardsift("score", tmp_path / "model", export_path, "--table", "all_scores")[0]
        == 0
    )
    holdout_scores, all_scores = (
        set(warehouse.table(name).read().collect())
        for name in ("fraud_scores", "all_scores")
    )
    assert holdout_scores and holdout_scores < all_scores


def test_fact_report_names_match_named_queries():
    assert FACT_REPORTS.keys() <= named_queries().keys()


def test_streams_and_named_queries_run_by_name(
    spark, warehouse, cardsift, odd_dir, tmp_path
):
    assert cardsift("stream", f"{odd_dir}/transaction_feed.*", "alerts")[0] == 0
    assert warehouse.table("high_risk_alerts").read().count() > 0
    assert (
        cardsift("query", "dq_counts", odd_dir, "--output", tmp_path / "counts")[0] == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 1
