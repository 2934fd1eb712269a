"""Tests for model accuracy on held-out months, data leakage and reproducible metrics."""

from datetime import date
from math import ceil, log
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardsift.functions.clock import DAY, to_export_seconds
from cardsift.models import queries, scorecard
from cardsift.models.anomalies import compute_anomaly_scores
from cardsift.models.backtest import backtest, compute_ranking_metrics
from cardsift.models.drift import compute_feature_drift
from cardsift.models.explain import explain
from cardsift.models.features import build_export_cases, select_features
from cardsift.models.odds import fraud_odds
from cardsift.models.scoring import train_and_score
from cardsift.schema import KEY
from cardsift.session import shared_folder
from cardsift.sources.tables import EXPORT, FEED, IDENTITY, read_table
from cardsift.streaming.queries import stream_fraud_scoring
from tests.builders import make_fact, make_facts_df, feed, make_df, record, values
from tests.compare import collect_rows, run_sql

TRAINING_CUTOFF_SECONDS = to_export_seconds(queries.TRAINING_CUTOFF)


def auc(scored: pd.DataFrame) -> float:
    """Return the ROC AUC: the fraction of (fraud, non-fraud) pairs ranked correctly, with ties counting as half."""
    fraud, non_fraud = (
        scored.score[(scored.isfraud == 1) == is_fraud].to_numpy()
        for is_fraud in (True, False)
    )
    return (np.sign(fraud[:, None] - non_fraud).mean() + 1) / 2


def top_fraud(scored: pd.DataFrame) -> int:
    ranked = scored.sort_values(
        ["score", "transactionid", "transactiondt"], ascending=[False, True, True]
    )
    return (ranked.isfraud[: ceil(len(ranked) / 100)] == 1).sum()


def test_model_scores_all_held_out_cases_with_high_auc(spark, data_root):
    scores = queries.fraud_score_model(spark, str(data_root / "sf0.01"))
    query = f"""SELECT transactionid, transactiondt, max(isfraud) FROM raw_transactions
                WHERE transactiondt BETWEEN {TRAINING_CUTOFF_SECONDS} AND 18316799 GROUP BY ALL ORDER BY ALL"""
    scored = scores.where("score BETWEEN 0 AND 1").drop("score")
    assert sorted(collect_rows(scored)) == collect_rows(
        run_sql(query, data_root / "sf0.01")
    )
    assert auc(scores.toPandas()) > 0.8


def test_streaming_model_ranks_feed_better_than_chance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = read_table(spark, data_dir, FEED).select("record_id", "isfraud").dropna()
    assert (
        auc(stream_fraud_scoring(spark, data_dir).join(labels, "record_id").toPandas())
        > 0.55
    )


def test_held_out_labels_and_transaction_ids_do_not_leak_into_scores(
    spark, odd_dir, warehouse
):
    export, identity = (read_table(spark, odd_dir, name) for name in (EXPORT, IDENTITY))
    flipped = export.withColumn(
        "isfraud",
        F.expr(
            f"smallint(if(transactiondt >= {TRAINING_CUTOFF_SECONDS}, 1 - isfraud, isfraud))"
        ),
    )
    renumbered = [
        df.withColumn("transactionid", F.col("transactionid") + 1000)
        for df in (flipped, identity)
    ]
    results = []
    for name, sources in (("plain", (export, identity)), ("changed", renumbered)):
        scores_table = warehouse.table(name)
        train_and_score(
            build_export_cases(*sources),
            queries.TRAINING_CUTOFF,
            f"{warehouse.folder}/{name}",
            scores_table,
        )
        results.append(
            [
                score
                for *_, score in values(
                    scores_table.read(), "transactionid", "transactiondt", "score"
                )
            ]
        )
    assert results[0] and results[0] == pytest.approx(results[1], abs=1e-7)


def test_backtest_metrics_are_reproducible_from_stored_scores(
    spark, data_root, warehouse
):
    cases = build_export_cases(read_table(spark, str(data_root / "sf0.01"), EXPORT))
    scores_table = warehouse.table("scores")
    months = [date(2017, 12, 1), date(2018, 2, 1), date(2018, 6, 1), date(2018, 7, 1)]
    first, *evaluated, last = sorted(backtest(cases, months, scores_table).collect())
    assert (first.train_cases, first.auc, last.test_cases, last.top_fraud_cases) == (
        0,
        None,
        0,
        None,
    )
    assert (
        last.train_cases
        == evaluated[-1].train_cases + evaluated[-1].test_cases
        == cases.count()
    )
    for row, (month, scored) in zip(
        evaluated, scores_table.read().toPandas().groupby("test_month"), strict=True
    ):
        assert (row.test_month, row.test_cases, row.test_fraud) == (
            month,
            len(scored),
            scored.isfraud.sum(),
        )
        assert (row.auc, row.top_fraud_cases) == (
            pytest.approx(auc(scored)),
            top_fraud(scored),
        ) and row.auc > 0.75


def test_backtest_without_training_fraud_returns_counts_and_null_metrics(
    spark, warehouse
):
    cases = build_export_cases(
        feed(spark, record(1), record(2, transactiondt=40 * DAY, isfraud=1))
    )
    metrics = backtest(cases, [date(2018, 1, 1)], warehouse.table("scores"))
    assert collect_rows(metrics) == [(date(2018, 1, 1), 1, 1, 1, None, None)]


def test_ranking_metrics_handle_tied_scores(spark):
    rng = np.random.default_rng(4)
    rows = [
        (date(2018, 1, 1), n % 50, n, int(rng.random() < 0.4), rng.integers(3) / 2)
        for n in range(701)
    ]
    schema = "test_month date, transactionid bigint, transactiondt bigint, isfraud smallint, score double"
    scored = make_df(spark, rows, schema)
    assert compute_ranking_metrics(scored).first()[1:] == (
        pytest.approx(auc(scored.toPandas())),
        top_fraud(scored.toPandas()),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_odds_model_coefficients_match_newtons_method(
    spark, data_root, odd_dir, folder
):
    folder = odd_dir if folder == "odd" else str(data_root / folder)
    query = """SELECT 1, ln(1 + abs(transactionamt)), card6 IS NOT DISTINCT FROM 'credit',
                      hour(make_timestamp(epoch_us(transactiondt))) <= 5, (r_emaildomain <> 'unknown') IS TRUE,
                      isfraud = 1
               FROM fact_transactions WHERE transactionamt IS NOT NULL"""
    data = np.array(collect_rows(run_sql(query, folder)), float)
    x = data[:, :5]
    y = data[:, 5]
    weights = np.zeros(5)
    penalty = np.diag([0, 1e-4, 1e-4, 1e-4, 1e-4])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + penalty, gradient)
    fitted = queries.fraud_odds_model(spark, folder).toPandas()
    assert list(fitted.term) == [
        "intercept",
        "log_amount",
        "credit",
        "night",
        "has_receiver",
    ]
    assert list(fitted.coefficient) == pytest.approx(weights, abs=1e-6)
    assert list(fitted.odds_ratio) == pytest.approx(np.exp(weights), rel=1e-6)


def test_odds_model_returns_nulls_for_single_class_input(spark):
    fitted = fraud_odds(
        make_facts_df(spark, make_fact(1), make_fact(2, amount=None, isfraud=1))
    )
    assert values(fitted, "coefficient", "odds_ratio") == [(None, None)] * 5


def test_feature_contributions_identify_injected_signal_and_sum_to_centered_log_odds(
    spark,
):
    amounts = [None, "5", "80"]
    rows = (
        record(
            n,
            isfraud=int(n % 5 == 0),
            card6="debit" if n % 5 else "prepaid",
            transactionamt=amounts[n % 3],
        )
        for n in range(2000)
    )
    cases = feed(spark, *rows)
    explanations = explain(
        scorecard.train(cases), cases, flag_at=0, reasons=100
    ).toPandas()
    overall = explanations[explanations.scope == "overall"]
    per_case = explanations[explanations.scope == "case"]
    assert list(overall[overall.feature_rank == 1].feature) == ["card6"]
    assert set(
        per_case[
            (per_case.transactionid % 5 == 0) & (per_case.feature_rank == 1)
        ].feature_value
    ) == {"prepaid"}

    totals = per_case.groupby("transactionid").agg(
        {"contribution": "sum", "score": "first"}
    )
    log_odds = np.log(totals.score / (1 - totals.score))
    assert list(totals.contribution) == pytest.approx(
        list(log_odds - log_odds.mean()), abs=1e-6
    )
    mean_abs_contributions = (
        per_case.contribution.abs().groupby(per_case.feature).mean()
    )
    assert dict(zip(overall.feature, overall.contribution)) == pytest.approx(
        mean_abs_contributions.to_dict()
    )


def test_anomaly_scores_rank_injected_outlier_highest_and_ignore_labels(spark):
    inliers = [
        record(
            n, transactionamt=str(10 + n % 30), card6=["debit", "credit", None][n % 3]
        )
        for n in range(500)
    ]
    cases = feed(spark, *inliers, record(500, transactionamt="90000"))
    scores = compute_anomaly_scores(cases)
    assert values(scores, "anomaly_score", "transactionid", "top_feature")[-1][1:] == (
        500,
        "amount",
    )
    assert (
        sum(values(scores, "anomaly_score")) == pytest.approx(0, abs=1e-3)
        and scores.count() == 501
    )
    assert values(
        compute_anomaly_scores(cases.drop("isfraud")), "anomaly_score"
    ) == values(scores, "anomaly_score")


def test_anomaly_scoring_writes_about_one_byte_per_feature_value(spark):
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    signal_exprs = [f"double(pmod(hash(id, {n}), 8)) AS v{n}" for n in range(1, 21)]
    export = spark.range(50_000, numPartitions=2)
    export = export.selectExpr(
        "id AS transactionid",
        "0L AS transactiondt",
        "5 AS transactionamt",
        *signal_exprs,
    )
    scores = compute_anomaly_scores(export)
    n_bytes = sum(
        path.stat().st_size for path in set(shared_dir.rglob("part-*")) - existing_files
    )
    assert n_bytes < 1.3 * 50_000 * len(select_features(export.columns))
    assert scores.count() == 50_000


def test_all_signal_columns_in_full_export_are_features(spark):
    signal_exprs = [
        f"double(if({n} = 200 AND id = 77, 5000, 1 + id % 2)) AS V{n}"
        for n in range(1, 340)
    ]
    export = spark.range(300).selectExpr(
        "id AS transactionid",
        "0L AS transactiondt",
        "5 AS transactionamt",
        *signal_exprs,
    )
    assert values(
        compute_anomaly_scores(export), "anomaly_score", "transactionid", "top_feature"
    )[-1][1:] == (77, "v200")


def test_model_amount_parsing_matches_ingestion(spark):
    amounts = make_df(
        spark,
        [("1d",), ("7f",), ("nan",), (" 1e1 ",), ("-inf",)],
        "transactionamt string",
    )
    parsed = amounts.selectExpr(select_features(amounts.columns)[0].value)
    assert [row[0] for row in parsed.collect()] == [None, None, None, 10, -np.inf]


def test_unsupervised_anomaly_scores_rank_fraud_high(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = (
        read_table(spark, data_dir, EXPORT)
        .groupBy(*KEY)
        .agg(F.max("isfraud").alias("isfraud"))
    )
    scores = queries.transaction_anomaly_scores(spark, data_dir).withColumnRenamed(
        "anomaly_score", "score"
    )
    assert auc(scores.join(labels, list(KEY)).toPandas()) > 0.75


def test_drift_matches_manual_psi_and_compares_only_consecutive_months(spark):
    card_types_by_time = {
        0: ["debit"] * 3 + ["credit"],
        31 * DAY: ["debit", "credit", "credit", None],
        95 * DAY: ["debit"] * 4,
    }
    rows = [
        record(
            n,
            transactiondt=second,
            card6=card_types[n % 4],
            p_emaildomain=f"{second}.{n}.test",
            transactionamt="1d",
        )
        for second, card_types in card_types_by_time.items()
        for n in range(400 if second else 200)
    ]
    drift_rows = compute_feature_drift(
        feed(spark, *rows, record(0, transactiondt=None), record(0, transactiondt=-1))
    ).collect()
    assert {row.transaction_month for row in drift_rows} == {date(2018, 1, 1)}
    proportions = [(0.25, 0.75), (0.5, 0.25), (0.25, 0.0001)]
    drifted = {
        row.feature: (row.psi, row.drift)
        for row in drift_rows
        if row.psi > 1e-9 or row.drift != "none"
    }
    assert drifted == {
        "card6": (
            pytest.approx(sum((a - b) * log(a / b) for a, b in proportions)),
            "major",
        )
    }
