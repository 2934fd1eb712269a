"""Fact table validation rules. Parquet does not enforce constraints, so every load validates its rows here."""

from collections.abc import Sequence
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsift.cleaning.transform import (
    amount_text,
    parse_export_seconds,
    fill_null_category,
    parse_fraud_flag,
    parse_transaction_id,
    normalize_core_names,
)
from cardsift.functions.clock import STORED_PERIOD, Period, export_time, start_of_hour
from cardsift.functions.numbers import overflows_money, is_infinity_string, to_money
from cardsift.functions.text import null_if_empty
from cardsift.schema import (
    ARRIVAL_ORDER,
    CATEGORIES,
    CATEGORY_LENGTHS,
    CORE_COLUMNS,
    REQUIRED_HEADERS,
)
from cardsift.sources.messages import parse_messages
from cardsift.sources.validation import require_columns


class ValidationSummary(NamedTuple):
    """Validation counts for a source; ``hours`` lists the hours since the Unix epoch that contain valid rows."""

    rows_extracted: int
    rows_rejected: int
    hours: list[int]

    @property
    def months(self) -> list[date]:
        """The months that contain valid rows."""
        return sorted(
            {start_of_hour(hour).date().replace(day=1) for hour in self.hours}
        )

    @property
    def rows_accepted(self) -> int:
        """The number of valid rows, including duplicates."""
        return self.rows_extracted - self.rows_rejected


def validate_transactions(
    source: DataFrame, period: Period = STORED_PERIOD, carry: Sequence[str] = ()
) -> DataFrame:
    """Cast rows to the fact table schema and flag rule violations without dropping any rows.

    The result has the nine fact columns, the passthrough columns in ``carry``, ``reason`` (the first violated rule,
    or null) and ``delivered`` (a struct of the raw values). Amounts are rounded to cents, null categories become
    ``unknown`` and empty categories become null.
    """
    source = _with_defaults(source)
    return source.select(
        *_build_validation_columns(source.schema, period, tuple(carry))
    )


def validate_feed(
    feed_df: DataFrame, period: Period = STORED_PERIOD, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`validate_transactions` to feed records, also rejecting those with a null arrival-order column."""
    require_columns(feed_df, REQUIRED_HEADERS + ARRIVAL_ORDER)
    null_reasons = (
        F.when(F.col(name).isNull(), f"{name}_null") for name in ARRIVAL_ORDER
    )
    return validate_transactions(feed_df, period, (*ARRIVAL_ORDER, *carry)).withColumn(
        "reason", F.coalesce("reason", *null_reasons)
    )


def validate_messages(
    messages_df: DataFrame, period: Period = STORED_PERIOD
) -> DataFrame:
    """Parse JSON messages and apply :func:`validate_transactions`, keeping the raw message in ``delivered``."""
    envelope_cols = ("message_id", "received_at", "payload")
    return (
        validate_transactions(
            parse_messages(messages_df), period, carry=(*envelope_cols, "fault")
        )
        .withColumns(
            {
                "reason": F.coalesce("fault", "reason"),
                "delivered": F.struct(*envelope_cols),
            }
        )
        .drop("fault", "payload")
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation metadata columns."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason", "delivered")


def count_rule_violations(
    source: DataFrame, period: Period = STORED_PERIOD
) -> DataFrame:
    """Count violations per rule in a single pass. A row may violate several rules."""
    source = _with_defaults(source)
    rules = _build_violation_conditions(source.schema, period)
    counts_df = source.agg(
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    return counts_df.unpivot([], list(rules), "rule_name", "violations").withColumn(
        "passed", F.col("violations") == 0
    )


def all_rows_valid(source: DataFrame, period: Period = STORED_PERIOD) -> bool:
    """Return whether every row passes validation, stopping at the first invalid row."""
    return (
        validate_transactions(source, period)
        .filter(F.col("reason").isNotNull())
        .isEmpty()
    )


def _with_defaults(source: DataFrame) -> DataFrame:
    """Normalize and check the columns, defaulting a missing ``isfraud`` column to 0. Existing nulls are not filled."""
    source = normalize_core_names(source)
    if "isfraud" not in source.columns:
        source = source.withColumn("isfraud", F.lit(0))
    require_columns(source, REQUIRED_HEADERS)
    return source


@lru_cache
def _build_validation_columns(
    source: StructType, period: Period, carry: tuple[str, ...]
) -> tuple[Column | str, ...]:
    """Build the validation projection. Cached to avoid hundreds of JVM calls on every streaming micro-batch."""
    rules = _build_violation_conditions(source, period)
    return (
        parse_transaction_id(source).alias("transactionid"),
        export_time(parse_export_seconds(source)).alias("transactiondt"),
        to_money(amount_text()).alias("transactionamt"),
        *(_clean_category(source, name).alias(name) for name in CATEGORIES),
        parse_fraud_flag(source).alias("isfraud"),
        *carry,
        F.coalesce(
            *(F.when(is_violated, name) for name, is_violated in rules.items())
        ).alias("reason"),
        F.struct(
            *(name for name in CORE_COLUMNS if name in source.names), *carry
        ).alias("delivered"),
    )


def _clean_category(source: StructType, name: str) -> Column:
    return (
        null_if_empty(fill_null_category(name))
        if name in source.names
        else F.lit(None).cast("string")
    )


def _build_violation_conditions(
    source: StructType, period: Period
) -> dict[str, Column]:
    seconds = parse_export_seconds(source)
    amount = amount_text()
    return {
        "transactionid_null": parse_transaction_id(source).isNull(),
        "transactiondt_null": seconds.isNull(),
        "isfraud_null": parse_fraud_flag(source).isNull(),
        "transactiondt_range": ~period.holds_seconds(seconds),
        "transactionamt_infinite": is_infinity_string(amount),
        "transactionamt_overflow": overflows_money(amount),
        **{
            f"{name}_length": (
                F.length(name) > max_length if name in source.names else F.lit(False)
            )
            for name, max_length in CATEGORY_LENGTHS.items()
        },
    }
