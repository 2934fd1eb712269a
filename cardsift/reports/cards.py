"""Per-card payment pattern reports, computed from the raw export.

A *payment* is identified by card, timestamp (in seconds) and transaction id; duplicate rows are merged by taking
the maximum amount and fraud flag. Payments can be heavily skewed by card, so no report here processes all of a
card's payments in a single task.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.cleaning.transform import amount_text
from cardsift.functions.clock import DAY, HOUR
from cardsift.functions.measures import is_fraud
from cardsift.functions.numbers import to_money
from cardsift.operators.sequences import with_next
from cardsift.operators.slices import Slices
from cardsift.schema import MONEY_SUM

_PAYMENT_KEY = ("card1", "transactiondt", "transactionid")
_LONG_MAX = 2**63 - 1


def card_payments(export: DataFrame) -> DataFrame:
    """Deduplicate the export to one row per payment, with its ``amount`` rounded to cents and its fraud flag."""
    return (
        _filter_complete_keys(export)
        .groupBy(*_PAYMENT_KEY)
        .agg(
            F.max(to_money(amount_text())).alias("amount"),
            F.max("isfraud").alias("isfraud"),
        )
    )


def probe_then_fraud(
    export: DataFrame,
    max_probe: Decimal = Decimal(10),
    min_fraud: Decimal = Decimal(100),
    max_gap: int = HOUR,
) -> DataFrame:
    """Find small payments where the card's next payment is a large fraud at most ``max_gap`` seconds later."""
    lead_columns = {
        "fraud_transactionid": "transactionid",
        "fraud_amt": "amount",
        "next_dt": "transactiondt",
        "next_flag": "isfraud",
    }
    return (
        with_next(
            card_payments(export),
            "card1",
            Slices.of(_filter_complete_keys(export), _PAYMENT_KEY),
            lead_columns,
        )
        .withColumn("gap_seconds", F.try_subtract("next_dt", "transactiondt"))
        .filter((F.col("amount") > 0) & (F.col("amount") <= max_probe))
        .filter(
            (F.col("next_flag") == 1)
            & (F.col("fraud_amt") >= min_fraud)
            & (F.col("gap_seconds") <= max_gap)
        )
        .select(
            *_PAYMENT_KEY,
            F.col("amount").alias("probe_amt"),
            "fraud_transactionid",
            "fraud_amt",
            "gap_seconds",
        )
    )


def card_testing_bursts(
    export: DataFrame, max_gap: int = 600, min_payments: int = 3
) -> DataFrame:
    """Find bursts of payments with the same card and amount, each within ``max_gap`` seconds of the previous one.

    Payments in the same ``max_gap``-second time bucket always belong to the same burst. They are pre-aggregated
    before windowing, so even the most skewed card and amount has only one row per bucket.
    """
    group_keys = ("card1", "amount")
    buckets_df = (
        card_payments(export)
        .filter(F.col("amount").isNotNull())
        .groupBy(
            *group_keys,
            F.expr(f"transactiondt div {max_gap:d}"),
            F.col("transactiondt") < 0,
        )
        .agg(
            F.min("transactiondt").alias("first_dt"),
            F.max("transactiondt").alias("last_dt"),
            F.count("*").alias("n_payments"),
            F.count_if(is_fraud()).alias("n_fraud"),
        )
    )
    time_window = Window.partitionBy(*group_keys).orderBy("first_dt")
    is_same_burst = (
        F.try_subtract("first_dt", F.lag("last_dt").over(time_window)) <= max_gap
    )
    return (
        buckets_df.withColumn("opens", F.when(is_same_burst, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(time_window))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("n_payments").alias("n_payments"),
            F.sum("n_fraud").alias("n_fraud"),
        )
        .filter(F.col("n_payments") >= min_payments)
        .drop("run")
    )


def card_velocity(export: DataFrame) -> DataFrame:
    """Compute card velocity per payment: prior hour and day counts, prior day spend, and time since the last payment.

    Payments in the same second are excluded from each other's metrics. Each count and sum is the difference of two
    running totals, which takes constant time per payment, whereas a sliding frame would re-aggregate the whole day.
    """
    slices = Slices.of(_filter_complete_keys(export), _PAYMENT_KEY)
    payments_df = slices.numbered(card_payments(export).drop("isfraud"), "slice")
    measures_df = payments_df.withColumns({"n": F.lit(1), "spent": F.col("amount")})
    partitioned_df = slices.spread(
        measures_df.unionByName(
            _build_slice_lookback(measures_df, slices), allowMissingColumns=True
        ),
        "slice",
    )

    # Clamp the timestamp above the minimum bigint so that the range frame bounds cannot underflow.
    clamped_time = F.greatest("transactiondt", F.lit(DAY - _LONG_MAX))
    time_window = Window.partitionBy("card1", "slice").orderBy(clamped_time)

    def aggregate_older_than(seconds: int, aggregate: Column) -> Column:
        return aggregate.over(
            time_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        )

    def sum_trailing(seconds: int, col_name: str) -> Column:
        prior_total, expired_total = (
            F.coalesce(aggregate_older_than(age, F.sum(col_name)), F.lit(0))
            for age in (0, seconds)
        )
        return prior_total - expired_total

    return partitioned_df.select(
        *_PAYMENT_KEY,
        "amount",
        sum_trailing(HOUR, "n").alias("n_hour"),
        sum_trailing(DAY, "n").alias("n_day"),
        sum_trailing(DAY, "spent").cast(MONEY_SUM).alias("amt_day"),
        F.try_subtract(
            "transactiondt", aggregate_older_than(0, F.max("transactiondt"))
        ).alias("seconds_since_prev"),
    ).filter(F.col("transactionid").isNotNull())


def _build_slice_lookback(payments_df: DataFrame, slices: Slices) -> DataFrame:
    """Build lookback rows, which have no transaction id, for cards that span a slice boundary.

    Each slice needs its first card's per-second totals for the preceding day, and that card's previous timestamp
    regardless of age. Each per-second total is therefore replicated to subsequent slices, up to one day ahead or
    the card's next timestamp, whichever is later.
    """
    per_second_df = (
        payments_df.filter(F.col("card1") == slices.end_of("slice")["card1"])
        .groupBy("slice", "card1", "transactiondt")
        .agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"))
    )
    # The timestamp following a slice's last one is unknown here, so use the end of the next slice as an upper bound.
    next_slice_end = slices.end_of(F.col("slice") + 1)
    next_time = F.coalesce(
        F.lead("transactiondt").over(
            Window.partitionBy("slice").orderBy("transactiondt")
        ),
        F.when(
            next_slice_end["card1"] == F.col("card1"), next_slice_end["transactiondt"]
        ),
    )
    one_day_later = F.least("transactiondt", F.lit(_LONG_MAX - DAY)) + DAY
    horizon_df = per_second_df.withColumn(
        "horizon", F.greatest(one_day_later, next_time)
    )
    return (
        slices.numbered(
            horizon_df,
            "until",
            transactiondt=F.col("horizon"),
            transactionid=F.lit(_LONG_MAX),
        )
        .filter("until > slice")
        .withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, "until")))
        .drop("horizon", "until")
    )


def _filter_complete_keys(export: DataFrame) -> DataFrame:
    has_card, has_time, has_transaction_id = (
        F.col(name).isNotNull() for name in _PAYMENT_KEY
    )
    return export.filter(has_card & has_time & has_transaction_id)
