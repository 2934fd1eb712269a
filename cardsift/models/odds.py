"""Explainable baseline model: fraud odds ratios for four simple transaction features."""

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import utc_hour
from cardsift.functions.measures import is_fraud
from cardsift.schema import UNKNOWN
from cardsift.session import checkpointed, create_literal_df


def fraud_odds(facts: DataFrame, penalty: float = 0.00005) -> DataFrame:
    """Return coefficients and odds ratios for the intercept, log amount, and the credit, night and receiver flags.

    Minimises the mean log loss plus ``penalty`` times the squared coefficients, over transactions with a non-null
    amount. Identical rows are first aggregated and weighted by their count, which preserves the loss and makes each
    iteration cheap. All estimates are null unless both classes are present.
    """
    terms = {
        "log_amount": F.log1p(F.abs("transactionamt")),
        "credit": F.col("card6").eqNullSafe("credit"),
        "night": utc_hour(F.col("transactiondt")) <= 5,
        "has_receiver": F.coalesce("r_emaildomain", F.lit(UNKNOWN)) != UNKNOWN,
    }
    columns = [
        term.cast("double").alias(name)
        for name, term in {**terms, "label": is_fraud()}.items()
    ]
    weighted_df = checkpointed(
        facts.filter(F.col("transactionamt").isNotNull()).groupBy(*columns).count()
    )

    rows = [{"term": name} for name in ("intercept", *terms)]
    if weighted_df.agg(F.min("label") < F.max("label")).first()[0]:
        estimator = LogisticRegression(
            regParam=2 * penalty,
            standardization=False,
            weightCol="count",
            tol=1e-14,
            maxIter=500,
        )
        model = estimator.fit(
            VectorAssembler(inputCols=list(terms), outputCol="features").transform(
                weighted_df
            )
        )
        for row, coefficient in zip(
            rows, [model.intercept, *model.coefficients.toArray().tolist()]
        ):
            row.update(coefficient=coefficient, odds_ratio=exp(coefficient))
    return create_literal_df(
        facts.sparkSession, rows, "term string, coefficient double, odds_ratio double"
    )
