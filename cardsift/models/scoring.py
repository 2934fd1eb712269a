"""Scoring job: train on historical cases, save the model, and score later cases."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import EXPORT_ORIGIN_UNIX, as_utc, to_export_seconds
from cardsift.models import scorecard
from cardsift.schema import CORE_COLUMNS, KEY
from cardsift.sinks.warehouse import Table


def train_and_score(
    cases_df: DataFrame, cutoff: date, model_path: str, table: Table
) -> None:
    """Train and save a model on cases before ``cutoff``, then overwrite ``table`` with scores for the rest.

    ``model_path`` must not already exist.
    """
    is_before_cutoff = F.col("transactiondt") < to_export_seconds(cutoff)
    scorecard.train(cases_df.filter(is_before_cutoff)).save(model_path)
    score_cases(cases_df.filter(~is_before_cutoff), model_path, table)


def score_cases(cases_df: DataFrame, model_path: str, table: Table) -> None:
    """Score ``cases_df`` with a saved model and overwrite ``table`` with the results."""
    table.replace(
        scorecard.with_score(PipelineModel.load(model_path), cases_df).select(
            *KEY, "isfraud", "score"
        )
    )


def train_on_facts(facts_df: DataFrame, cutoff: date, model_path: str) -> None:
    """Train and save a model on stored transactions before ``cutoff``, using only fields available in a live feed."""
    train_df = facts_df.filter(F.col("transactiondt") < F.lit(as_utc(cutoff))).select(
        *CORE_COLUMNS
    )
    export_seconds = F.unix_seconds("transactiondt") - EXPORT_ORIGIN_UNIX
    scorecard.train(train_df.withColumn("transactiondt", export_seconds)).save(
        model_path
    )
