"""Entry points that run each model with default parameters on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsift.functions.clock import STORED_PERIOD, to_export_seconds
from cardsift.models import drift, scorecard
from cardsift.models.anomalies import compute_anomaly_scores
from cardsift.models.backtest import backtest
from cardsift.models.explain import explain
from cardsift.models.features import build_export_cases
from cardsift.models.odds import fraud_odds
from cardsift.models.scoring import train_and_score
from cardsift.sinks.warehouse import Warehouse
from cardsift.sources.tables import EXPORT, FACTS, IDENTITY, read_table

TRAINING_CUTOFF = date(2018, 5, 1)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the export's cases before ``cutoff``, then store and return scores for the later ones."""
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table("fraud_scores")
    train_and_score(
        _read_cases_with_identity(spark, data_dir),
        cutoff,
        f"{warehouse.folder}/models/scorecard",
        table,
    )
    return table.read()


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every month that has at least two months of history."""
    table = Warehouse.fresh(spark).table("backtest_scores")
    return backtest(
        build_export_cases(read_table(spark, data_dir, EXPORT)),
        STORED_PERIOD.months()[2:],
        table,
    )


def fraud_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model on the stored transactions and return its odds ratios."""
    return fraud_odds(read_table(spark, data_dir, FACTS))


def fraud_feature_importance(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on the export's cases before ``cutoff``, and explain the model on the later ones."""
    cases_df = _read_cases_with_identity(spark, data_dir)
    is_before_cutoff = F.col("transactiondt") < to_export_seconds(cutoff)
    return explain(
        scorecard.train(cases_df.filter(is_before_cutoff)),
        cases_df.filter(~is_before_cutoff),
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every transaction in the export, with no period filter."""
    export_df = read_table(spark, data_dir, EXPORT)
    identity_df = read_table(spark, data_dir, IDENTITY)
    return compute_anomaly_scores(
        build_export_cases(export_df, identity_df, period=None)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month drift for each feature in the export."""
    return drift.compute_feature_drift(read_table(spark, data_dir, EXPORT))


def _read_cases_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_export_cases(
        read_table(spark, data_dir, EXPORT), read_table(spark, data_dir, IDENTITY)
    )
