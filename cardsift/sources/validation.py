"""Fail-fast checks applied to every source before processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsift.errors import SourceError
from cardsift.schema import REQUIRED_HEADERS

MIN_COLUMNS = 2


def require_columns(
    df: DataFrame, required_cols: Sequence[str] = REQUIRED_HEADERS
) -> None:
    """Raise ``SourceError`` listing any missing required columns. Matching is case-insensitive, as in Spark."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in actual_cols]
    if missing_cols:
        raise SourceError(f"Source lacks required columns: {', '.join(missing_cols)}")


def validate_source(
    df: DataFrame, required_cols: Sequence[str] = REQUIRED_HEADERS
) -> None:
    """Raise ``SourceError`` on too few columns (e.g. a wrong delimiter), missing required columns or no rows."""
    if len(df.columns) < MIN_COLUMNS:
        raise SourceError(
            f"Source has {len(df.columns)} column(s); at least {MIN_COLUMNS} are needed"
        )
    require_columns(df, required_cols)
    # ``isEmpty`` would open every input split; ``take`` stops as soon as it finds a row.
    if not df.select().take(1):
        raise SourceError("Source has no rows")
