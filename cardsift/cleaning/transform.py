"""Transform step shared by all sources: a single projection that works for both batch and streaming."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from cardsift.errors import RejectedRowsError
from cardsift.functions.clock import export_time
from cardsift.functions.numbers import to_decimal, to_double, to_integer
from cardsift.schema import CATEGORIES, CORE_COLUMNS, SECONDS, UNKNOWN
from cardsift.sources.validation import require_columns


class TransformResult(NamedTuple):
    """Typed valid rows, and the raw rows rejected for a missing transaction ID or fraud flag."""

    rows: DataFrame
    set_aside: DataFrame


def transform_transactions(df: DataFrame, strict: bool = False) -> TransformResult:
    """Reject rows without a transaction ID or fraud flag and apply :func:`cast_transactions` to the rest.

    With ``strict``, any rejected row raises ``RejectedRowsError``. This check scans the input, so it is batch-only.
    """
    require_columns(df)
    df = normalize_core_names(df)
    is_valid = (
        parse_transaction_id(df.schema).isNotNull()
        & parse_fraud_flag(df.schema).isNotNull()
    )
    result = TransformResult(
        cast_transactions(df.filter(is_valid)), df.filter(~is_valid)
    )
    if strict and not result.set_aside.isEmpty():
        raise RejectedRowsError("Source has rows without transaction id or fraud flag")
    return result


def cast_transactions(df: DataFrame, amount: Column | None = None) -> DataFrame:
    """Cast export seconds to UTC timestamps, amounts to doubles, and the ID and fraud flag to integers.

    Fields may be strings or numbers; unparseable values become null. Null categories become ``unknown``, but missing
    category columns are not added. No rows are dropped and extra columns pass through. ``amount`` overrides the
    default, unrounded amount expression.
    """
    require_columns(df)
    df = normalize_core_names(df)
    return df.withColumns(
        {
            "transactionid": parse_transaction_id(df.schema),
            "transactiondt": export_time(parse_export_seconds(df.schema)),
            "transactionamt": to_double(amount_text()) if amount is None else amount,
            **{
                name: fill_null_category(name)
                for name in CATEGORIES
                if name in df.columns
            },
            "isfraud": parse_fraud_flag(df.schema),
        }
    )


def warning_counts(df: DataFrame) -> list[Column]:
    """Build aggregates over raw data that count rows, null and negative amounts, and nulls per category column."""
    amount = to_double(amount_text())
    source_cols = normalize_core_names(df).columns
    return [
        F.count("*").alias("total_rows"),
        F.count_if(amount.isNull()).alias("null_amounts"),
        F.count_if(amount < 0).alias("negative_amounts"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in CATEGORIES
            if name in source_cols
        ),
    ]


def normalize_core_names(df: DataFrame) -> DataFrame:
    """Lowercase the core column names, leaving the others unchanged."""
    return df.toDF(
        *(name.lower() if name.lower() in CORE_COLUMNS else name for name in df.columns)
    )


def parse_transaction_id(schema: StructType) -> Column:
    """Parse ``transactionid`` as a ``bigint``, truncating fractions and returning null on overflow."""
    return _cast_to_integer(schema["transactionid"], "bigint")


def parse_fraud_flag(schema: StructType) -> Column:
    """Parse ``isfraud`` as a ``smallint``, truncating fractions and returning null on overflow."""
    return _cast_to_integer(schema["isfraud"], "smallint")


def parse_export_seconds(schema: StructType) -> Column:
    """Parse ``transactiondt`` as a number of seconds, with up to microsecond precision."""
    data_type = schema["transactiondt"].dataType
    seconds = F.col("transactiondt")
    if isinstance(data_type, StringType):
        return to_decimal(seconds, SECONDS)
    return seconds.try_cast(
        "bigint" if isinstance(data_type, IntegralType) else SECONDS
    )


def amount_text() -> Column:
    """Return the raw amount as a string, regardless of its source type."""
    return F.col("transactionamt").cast("string")


def fill_null_category(name: str) -> Column:
    """Replace nulls in a category column with ``unknown`` so reports show them as a named group."""
    return F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))


def _cast_to_integer(field: StructField, integer_type: str) -> Column:
    if isinstance(field.dataType, StringType):
        return to_integer(F.col(field.name), integer_type)
    return F.col(field.name).try_cast(integer_type)
