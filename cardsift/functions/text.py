"""String expressions for CSV fields, null markers and email domains.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each source file has its own
header and parse errors must be reported, so lines are split with a regex instead.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsift.schema import NULL_MARKERS, UNKNOWN

# A CSV field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def quoted_name(name: str) -> str:
    """Backtick-quote a column or table name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),")),
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a :func:`split_csv_line` field and unescape its inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing_sql(name: str) -> str:
    """Return SQL that replaces empty strings and null markers in the named column with null."""
    return f"if({quoted_name(name)} IN {NULL_MARKERS}, NULL, {quoted_name(name)})"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def unknown_if_blank(text: Column) -> Column:
    """Replace nulls and empty strings with ``unknown``."""
    return F.when(text != "", text).otherwise(UNKNOWN)


def normal_domain(domain: Column) -> Column:
    """Normalise an email domain by trimming it and lowercasing ASCII letters only, as in DNS comparison."""
    return unknown_if_blank(
        F.translate(F.trim(domain), string.ascii_uppercase, string.ascii_lowercase)
    )
