"""Data quality reports on exports and feeds, for pipeline operators."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.cleaning.screening import filter_valid_rows, validate_transactions
from cardsift.cleaning.transform import amount_text, warning_counts
from cardsift.functions.clock import (
    DAY,
    HOUR,
    STORED_PERIOD,
    Period,
    to_export_seconds,
    export_time,
    utc_date,
    utc_month,
)
from cardsift.functions.measures import total_amount
from cardsift.functions.numbers import to_double
from cardsift.operators.versions import get_latest_per_key
from cardsift.reports.periods import with_month
from cardsift.schema import ARRIVAL_ORDER, CATEGORIES, CORE_COLUMNS, KEY, MONTH


def quality_counts(export: DataFrame) -> DataFrame:
    """Return one row counting the export's rows, null and negative amounts, and nulls per categorical column."""
    return export.agg(*warning_counts(export))


def amount_anomalies(export: DataFrame) -> DataFrame:
    """Return rows whose amount is ``missing``, ``unreadable``, ``infinite`` or ``negative``, with its raw text."""
    amount = F.col("amount")
    anomaly = (
        F.when(F.col("amount_text").isNull(), "missing")
        .when(amount.isNull(), "unreadable")
        .when(F.abs(amount) == float("inf"), "infinite")
        .otherwise("negative")
    )
    amounts_df = export.select(
        *KEY,
        amount_text().alias("amount_text"),
        to_double(amount_text()).alias("amount"),
    )
    is_valid = (amount >= 0) & (amount < float("inf"))
    return amounts_df.filter(~is_valid.eqNullSafe(True)).withColumn("anomaly", anomaly)


def duplicate_keys(export: DataFrame) -> DataFrame:
    """Find keys that occur more than once; ``n_versions`` above 1 means that their rows have conflicting values."""
    return (
        export.filter(F.col("transactiondt").isNotNull())
        .groupBy(*CORE_COLUMNS)
        .count()
        .groupBy(*KEY)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def out_of_range_rows(export: DataFrame, period: Period = STORED_PERIOD) -> DataFrame:
    """Return rows timestamped ``before`` or ``after`` the period, with the month partition each would require."""
    seconds = F.col("transactiondt")
    return export.filter(~period.holds_seconds(seconds)).select(
        *KEY,
        F.when(seconds < to_export_seconds(period.start), "before")
        .otherwise("after")
        .alias("side"),
        utc_month(export_time(seconds)).alias("needed_month"),
    )


def feed_reconciliation(
    facts: DataFrame, feed: DataFrame, period: Period = STORED_PERIOD
) -> DataFrame:
    """Summarise per month what merging the feed would change: new keys, updated amounts and updated fraud flags."""
    valid_df = filter_valid_rows(
        validate_transactions(feed, period, ARRIVAL_ORDER)
    ).select(*KEY, "transactionamt", "isfraud", *ARRIVAL_ORDER)
    compared_fields = F.struct(F.col("transactionamt").alias("amount"), "isfraud")
    stored_df = facts.select(*KEY, compared_fields.alias("old"))
    incoming_df = get_latest_per_key(valid_df, KEY, ARRIVAL_ORDER).select(
        *KEY, compared_fields.alias("new")
    )

    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    amount_diff = F.coalesce(new["amount"], F.lit(0)) - F.coalesce(
        old["amount"], F.lit(0)
    )
    return (
        with_month(stored_df.join(incoming_df, list(KEY), "full"))
        .groupBy(MONTH)
        .agg(
            F.count_if(new.isNull()).alias("only_stored"),
            F.count_if(old.isNull()).alias("only_feed"),
            F.count_if(in_both).alias("in_both"),
            F.count_if(in_both & ~old["amount"].eqNullSafe(new["amount"])).alias(
                "amount_changed"
            ),
            F.count_if(old["isfraud"] != new["isfraud"]).alias("flag_changed"),
            total_amount(F.when(in_both, amount_diff)).alias("amount_difference"),
        )
    )


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """Count records per arrival date that are future-dated, over an hour, day or week late, or from a prior month."""
    # Clamp event times to the supported date range; out-of-range values still count as early or late.
    clamped_seconds = F.least(
        F.greatest("transactiondt", F.lit(to_export_seconds(date.min))),
        F.lit(to_export_seconds(date.max)),
    )
    timestamps_df = feed.select(
        "received_at",
        F.when(F.col("transactiondt").isNotNull(), export_time(clamped_seconds)).alias(
            "time"
        ),
    )
    arrival_time = F.col("received_at")
    event_time = F.col("time")
    delay_micros = F.unix_micros(arrival_time) - F.unix_micros(event_time)
    delay_thresholds = {"over_hour": HOUR, "over_day": DAY, "over_week": 7 * DAY}
    return timestamps_df.groupBy(utc_date(arrival_time).alias("received_date")).agg(
        F.count("*").alias("n_records"),
        F.count_if(event_time.isNull()).alias("no_time"),
        F.count_if(delay_micros < 0).alias("ahead"),
        *(
            F.count_if(delay_micros > threshold * 10**6).alias(name)
            for name, threshold in delay_thresholds.items()
        ),
        F.count_if(utc_date(event_time) < utc_month(arrival_time)).alias(
            "earlier_month"
        ),
    )


def hourly_quality(feed: DataFrame) -> DataFrame:
    """Count records, missing required fields, invalid amounts and null categories per arrival hour.

    Supports streaming DataFrames.
    """
    amount = to_double(amount_text())
    epoch_seconds = F.unix_seconds("received_at")
    return feed.groupBy(
        F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(HOUR))).alias(
            "hour_start"
        )
    ).agg(
        F.count("*").alias("n_records"),
        F.count_if(_count_nulls(*KEY, "isfraud") > 0).alias("missing_required"),
        F.count_if(amount.isNull()).alias("null_amounts"),
        F.count_if(amount < 0).alias("negative_amounts"),
        F.sum(_count_nulls(*CATEGORIES)).alias("null_categories"),
    )


def identity_coverage(
    export: DataFrame, feed: DataFrame, identity: DataFrame
) -> DataFrame:
    """Count transaction ids and their identity rows, grouped by which of the three sources contain the id."""

    def tag_ids(df: DataFrame, source_id: int) -> DataFrame:
        return df.filter(F.col("transactionid").isNotNull()).select(
            "transactionid", F.lit(source_id).alias("place")
        )

    coverage_df = (
        tag_ids(export, 0)
        .union(tag_ids(feed, 1))
        .union(tag_ids(identity, 2))
        .groupBy("transactionid")
        .agg(
            F.some(F.col("place") == 0).alias("in_export"),
            F.some(F.col("place") == 1).alias("in_feed"),
            F.count_if(F.col("place") == 2).alias("checks"),
        )
    )
    return coverage_df.groupBy(
        "in_export", "in_feed", (F.col("checks") > 0).alias("in_identity")
    ).agg(
        F.count("*").alias("n_ids"),
        F.sum("checks").alias("identity_rows"),
        F.count_if(F.col("checks") > 1).alias("repeated_ids"),
    )


def _count_nulls(*col_names: str) -> Column:
    return sum(F.col(name).isNull().cast("int") for name in col_names)
