"""Walk-forward backtesting: evaluate the fraud model's ranking for each month after training on earlier months."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import export_time, utc_month
from cardsift.functions.measures import is_fraud
from cardsift.models.case_blocks import score_blocks, build_case_blocks
from cardsift.models.fitting import Past, fit_weights, count_cases_by_period
from cardsift.models.scorecard import SCORE_DIGITS
from cardsift.operators.sequences import with_running_totals
from cardsift.operators.slices import Slices
from cardsift.schema import KEY
from cardsift.session import create_literal_df
from cardsift.sinks.warehouse import Table

_UNIX_EPOCH = date(1970, 1, 1)


def backtest(
    cases: DataFrame, test_months: Sequence[date], scores_table: Table
) -> DataFrame:
    """Score each test month with a model trained on all earlier cases, and return one row of metrics per month.

    Overwrites ``scores_table`` with all scores, then evaluates it with :func:`compute_ranking_metrics`. A month whose
    training data lacks either fraudulent or legitimate cases gets no model and null metrics. Cases are encoded once
    for all models; the encoding is stateless, so later months cannot leak into earlier models.
    """
    month = utc_month(export_time(F.col("transactiondt")))
    blocks = build_case_blocks(
        cases, F.unix_date(month), month.alias("test_month"), *KEY, "isfraud"
    )
    period_counts = count_cases_by_period(blocks)
    train_windows = {
        month_start: Past.before((month_start - _UNIX_EPOCH).days, period_counts)
        for month_start in test_months
    }
    models = fit_weights(
        blocks, [window for window in train_windows.values() if window.has_both_labels]
    )
    scores_table.replace(
        score_blocks(blocks, models).withColumn("score", F.round("score", SCORE_DIGITS))
    )

    folds = [
        _summarize_fold(month_start, train_windows[month_start], period_counts)
        for month_start in sorted(test_months)
    ]
    schema = "test_month date, train_cases bigint, test_cases bigint, test_fraud bigint"
    return create_literal_df(cases.sparkSession, folds, schema).join(
        compute_ranking_metrics(scores_table.read()), "test_month", "left"
    )


def compute_ranking_metrics(scores: DataFrame, top_percent: int = 1) -> DataFrame:
    """Compute the exact ROC AUC and the fraud count among the top-scoring cases for each ``test_month``.

    Both metrics use each case's rank within the month, with ties broken by ascending ID, then time. For the AUC, tied
    cases are assigned their average rank (the Mann-Whitney statistic).
    """
    sort_keys = ["descending", *KEY]
    cases = scores.select(
        "test_month", (0.0 - F.col("score")).alias("descending"), *KEY, "isfraud"
    )
    slices = Slices.of(cases, ["test_month", *sort_keys])
    ranked_df = with_running_totals(
        cases, ["test_month"], sort_keys, slices, {"place": F.lit(1)}
    )

    is_top = (F.col("place") - 1) * 100 < F.col("place_overall") * top_percent
    tie_groups = ranked_df.groupBy("test_month", "descending").agg(
        F.count_if(is_fraud()).alias("fraud"),
        F.count_if(~is_fraud()).alias("honest"),
        F.avg(F.col("place_overall") - F.col("place")).alias("outranked"),
        F.count_if(is_fraud() & is_top).alias("top_fraud"),
    )
    n_fraud = F.sum("fraud").cast("double")
    n_legitimate = F.sum("honest")
    auc = F.try_divide(
        F.sum(F.col("fraud") * F.col("outranked")) - n_fraud * (n_fraud - 1) / 2,
        n_fraud * n_legitimate,
    )
    return tie_groups.groupBy("test_month").agg(
        auc.alias("auc"),
        F.when(auc.isNotNull(), F.sum("top_fraud")).alias("top_fraud_cases"),
    )


def _summarize_fold(
    test_month: date, train_window: Past, period_counts: dict[int, Sequence[int]]
) -> dict:
    test_cases, test_fraud = period_counts.get(train_window.period, (0, 0))
    return {
        "test_month": test_month,
        "train_cases": train_window.n_cases,
        "test_cases": test_cases,
        "test_fraud": test_fraud,
    }
