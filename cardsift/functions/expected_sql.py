"""DuckDB SQL equivalents of the shared column expressions.

Each ``expected_sql`` module defines its package's expected results in simple SQL that is not meant to scale. The
tests run it in DuckDB and compare the results with the job output.
"""

from cardsift.schema import NULL_MARKERS

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def is_number(text: str) -> str:
    """Return SQL that checks whether a string is a number in decimal or scientific notation."""
    return f"regexp_full_match(trim({text}, ' '), '{_NUMBER}')"


def is_infinity(text: str) -> str:
    """Return SQL that checks whether a string is an infinity literal."""
    return f"regexp_full_match(lower(trim({text}, ' ')), '[+-]?(inf|infinity)')"


def double(text: str) -> str:
    """Return SQL that parses a string as a double."""
    return f"(CASE WHEN {is_number(text)} OR {is_infinity(text)} THEN try_cast(trim({text}, ' ') AS DOUBLE) END)"


def to_decimal_sql(text: str, precision_scale: str = "12, 2") -> str:
    """Return SQL that parses a string as a rounded decimal, using the money type by default."""
    wide_decimal = f"try_cast(trim({text}, ' ') AS DECIMAL(38, 12))"
    return f"(CASE WHEN {is_number(text)} THEN try_cast({wide_decimal} AS DECIMAL({precision_scale})) END)"


def instant(seconds: str) -> str:
    """Return SQL that converts the export's offset in seconds to a UTC timestamp."""
    return (
        f"(CASE WHEN {seconds} >= -63647683200 AND {seconds} < 251890214400 "
        f"THEN make_timestamp((({seconds} + 1512086400) * 1000000)::BIGINT) END)"
    )


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a stored timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def month(timestamp: str = "transactiondt") -> str:
    """Return SQL that truncates a UTC timestamp to the first day of its month."""
    return f"date_trunc('month', {timestamp})::DATE"


def null_if_missing(text: str) -> str:
    """Return SQL that replaces null markers with null."""
    return f"(CASE WHEN {text} NOT IN {NULL_MARKERS} THEN {text} END)"


def rounded_divide(numerator: str, denominator: str, precision: int) -> str:
    """Return SQL that divides and rounds half away from zero to two decimal places.

    Uses integer arithmetic because decimal division is inexact in DuckDB.
    """
    a = f"(({numerator})::DECIMAL(30, 2) * 100)::HUGEINT"
    b = f"nullif((({denominator})::DECIMAL(30, 2) * 100)::HUGEINT, 0)"
    hundredths = (
        f"sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b})))"
    )
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


FRAUD_COUNTS = "count(*) AS total_transactions, sum(isfraud)::BIGINT AS total_fraud"
FRAUD_RATE = f"{rounded_divide('100 * sum(isfraud)', 'count(*)', 9)} AS fraud_rate_pct"
FRAUD_FIGURES = f"{FRAUD_COUNTS}, {FRAUD_RATE}"
FRAUD_AMOUNT = (
    "coalesce(sum(transactionamt) FILTER (isfraud = 1), 0)::DECIMAL(22, 2) AS fraud_amt"
)
MEAN_AMOUNT = rounded_divide("sum(transactionamt)", "count(transactionamt)", 12)
FACTS = f"(SELECT * REPLACE ({to_utc_sql('transactiondt')} AS transactiondt) FROM fact_transactions)"
FEED = f"(SELECT * REPLACE ({to_utc_sql('received_at')} AS received_at) FROM transaction_feed)"
