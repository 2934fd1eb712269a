"""Metric restatements caused by chargebacks and corrections, computed from the audit trail's record versions."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import as_utc
from cardsift.functions.measures import is_fraud, percentage, total_amount
from cardsift.reports.periods import with_month
from cardsift.schema import MONTH


def is_known_at(as_of: date | datetime) -> Column:
    """Return whether a version was current at ``as_of``, given all records received at or before that time."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    as_of = F.lit(as_utc(as_of))
    return (start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of))


def fraud_restatement(versions: DataFrame, reported_at: date | datetime) -> DataFrame:
    """Return monthly volume, fraud count, rate and loss as of ``reported_at`` (``*_reported``) and now (``*_now``).

    The difference is the restatement that the earlier report needs. Both are computed in a single pass, without a join.
    """
    metrics = []
    for suffix, in_snapshot in (
        ("reported", is_known_at(reported_at)),
        ("now", F.col("valid_to").isNull()),
    ):
        n_rows = F.count_if(in_snapshot)
        n_fraud = F.count_if(in_snapshot & is_fraud())
        metrics += [
            n_rows.alias(f"transactions_{suffix}"),
            n_fraud.alias(f"fraud_{suffix}"),
            percentage(n_fraud, n_rows).alias(f"fraud_rate_pct_{suffix}"),
            total_amount(
                F.when(in_snapshot & is_fraud(), F.col("transactionamt"))
            ).alias(f"fraud_amt_{suffix}"),
        ]
    return with_month(versions).groupBy(MONTH).agg(*metrics)
