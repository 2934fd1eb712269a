"""Lag, lead and running-total reports over the fact table.

Transactions are ordered by time, then ID. There are only a few card networks, so each sequence is split into
slices (see :mod:`cardsift.operators.slices`) to avoid processing a whole network in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import amount_ratio, is_fraud
from cardsift.operators.sequences import with_next, with_previous, with_running_totals
from cardsift.operators.slices import Slices
from cardsift.operators.versions import first_per_key
from cardsift.schema import KEY, MONEY_SUM, UNKNOWN
from cardsift.session import checkpointed

_TIME_ORDER = ("transactiondt", "transactionid")
_NETWORK_TIME_ORDER = ("card4", *_TIME_ORDER)


def lag_spike(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each amount with the previous one on the same card network, plus their difference and ratio.

    If ``limit`` is set, only the earliest ``limit`` rows are computed and returned, in order.
    """
    df = _checkpoint_earliest(_filter_known_networks(facts), limit)
    amount = F.col("transactionamt")
    previous = F.col("prev_transaction_amt")
    lagged = with_previous(
        df,
        "card4",
        Slices.of(df, _NETWORK_TIME_ORDER),
        {"prev_transaction_amt": "transactionamt"},
    )
    report = lagged.withColumns(
        {
            "amt_delta": amount - previous,
            "amt_ratio_vs_prev": amount_ratio(amount, previous),
        }
    )
    return _take_earliest(report, limit)


def lead_probe(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each transaction with the amount and fraud flag of the next one on the same card network.

    If ``limit`` is set, only the earliest ``limit`` rows are returned, in order. Their lead values can still come
    from rows beyond the limit.
    """
    df = _filter_known_networks(facts)
    if limit is not None:
        earliest = _checkpoint_earliest(df, limit)
        remaining = df.filter(
            F.struct(*_TIME_ORDER)
            > earliest.agg(F.max(F.struct(*_TIME_ORDER))).scalar()
        )
        df = checkpointed(
            earliest.unionByName(first_per_key(remaining, ["card4"], _TIME_ORDER))
        )
    lead_columns = {
        "next_transaction_amt": "transactionamt",
        "next_is_fraud": "isfraud",
    }
    return _take_earliest(
        with_next(df, "card4", Slices.of(df, _NETWORK_TIME_ORDER), lead_columns), limit
    )


def running_fraud(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each transaction with the cumulative fraud loss and count since the start of the history.

    If ``limit`` is set, only the earliest ``limit`` rows are computed and returned, in order.
    """
    df = _checkpoint_earliest(facts.select(*KEY, "transactionamt", "isfraud"), limit)
    values = {
        "lost": F.when(is_fraud(), F.col("transactionamt")).otherwise(0),
        "running_fraud_count": F.col("isfraud"),
    }
    running_totals = with_running_totals(
        df, [], _TIME_ORDER, Slices.of(df, _TIME_ORDER), values
    )
    cumulative_loss = F.col("lost").cast(MONEY_SUM).alias("cumulative_fraud_amt")
    return _take_earliest(
        running_totals.select(*df.columns, cumulative_loss, "running_fraud_count"),
        limit,
    )


def top_fraud_spikes(facts: DataFrame, top: int = 20) -> DataFrame:
    """Return the largest spikes, by ratio, between consecutive fraud amounts on the same card network."""
    fraud = facts.filter(is_fraud()).select(*KEY, "transactionamt", "card4")
    return (
        with_previous(
            fraud,
            "card4",
            Slices.of(fraud, _NETWORK_TIME_ORDER),
            {"prev_amt": "transactionamt"},
        )
        .drop("card4")
        .withColumn(
            "spike_ratio", amount_ratio(F.col("transactionamt"), F.col("prev_amt"))
        )
        .orderBy(F.desc_nulls_last("spike_ratio"), *_TIME_ORDER)
        .limit(top)
    )


def _filter_known_networks(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("card4") != UNKNOWN).select(
        *KEY, "transactionamt", "card4", "isfraud"
    )


def _take_earliest(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.orderBy(*_TIME_ORDER).limit(limit)


def _checkpoint_earliest(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else checkpointed(_take_earliest(df, limit))
