"""Column expressions for parsing numeric strings.

Spark's casts accept Java literals such as ``1d``, ``7f`` and ``NaN``, which are typos when they appear in an export.
Strings are therefore validated against a numeric pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.schema import MONEY

_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INFINITY_PATTERN = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"
# Matches each digit beyond the 19 significant digits that a bigint can hold.
_EXCESS_DIGIT_PATTERN = r"(\A *+[+-]?[0.]*+(?:\d\.?){19}|\G(?!\A))\d(\.?)"


def is_numeric_string(text: Column) -> Column:
    """Return whether the string is a number in decimal or scientific notation, ignoring surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def is_infinity_string(text: Column) -> Column:
    """Return whether the string is ``inf`` or ``infinity`` (case-insensitive, optionally signed)."""
    return _has_letter(text, "f") & text.rlike(_INFINITY_PATTERN)


def to_double(text: Column) -> Column:
    """Parse a string as a double, including infinities. Return null if it is invalid."""
    return F.when(
        is_numeric_string(text) | is_infinity_string(text), text.try_cast("double")
    )


def to_double_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`to_double`, for expressions stored as strings."""
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}|{_INFINITY_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a string directly as a decimal, rounding half away from zero. Return null if invalid or out of range."""
    # Rescaling a number like 1e-99999999 would take minutes, so treat values that underflow a double as zero.
    safe_text = F.when(
        _has_letter(text, "e") & (text.try_cast("double") == 0), "0"
    ).otherwise(text)
    return F.when(is_numeric_string(text), safe_text.try_cast(decimal_type))


def to_money(text: Column) -> Column:
    """Parse a string as an amount rounded to cents. Return null if invalid or too large for the fact table."""
    return to_decimal(text, MONEY)


def overflows_money(text: Column) -> Column:
    """Return whether a numeric string overflows ``MONEY``, which requires at least ten digits or an exponent."""
    return (
        ((F.octet_length(text) >= 10) | _has_letter(text, "e"))
        & is_numeric_string(text)
        & to_money(text).isNull()
    )


def to_integer(text: Column, integer_type: str) -> Column:
    """Parse a string as an integer, truncating toward zero (``7.0`` is 7). Return null if invalid or out of range."""
    # Zero out excess digits first, or the decimal cast could round 0.99... up to 1.
    truncated = to_decimal(
        F.regexp_replace(text, _EXCESS_DIGIT_PATTERN, r"$1\0$2"), "decimal(38,19)"
    ).try_cast(integer_type)
    return F.when(text.rlike(r"\A\d++\z"), text.try_cast(integer_type)).otherwise(
        truncated
    )


def finite(number: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = number.cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _has_letter(text: Column, letter: str) -> Column:
    """Check for a letter in either case. This cheap pre-check lets most rows skip a regex match or a second parse."""
    return text.contains(letter.lower()) | text.contains(letter.upper())
