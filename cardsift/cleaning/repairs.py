"""Repairs for known upstream data errors. Applied to quarantined records on request, never automatically on load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.cleaning.transform import parse_export_seconds
from cardsift.functions.clock import EXPORT_ORIGIN_UNIX, STORED_PERIOD, Period


def from_unix_seconds(records: DataFrame, period: Period = STORED_PERIOD) -> DataFrame:
    """Convert ``transactiondt`` to export seconds where it falls in ``period`` only when read as Unix seconds."""
    seconds = parse_export_seconds(records.schema)
    rebased_seconds = F.try_subtract(seconds, F.lit(EXPORT_ORIGIN_UNIX))
    is_unix = period.holds_seconds(rebased_seconds) & ~period.holds_seconds(seconds)
    return records.withColumn(
        "transactiondt", F.when(is_unix, rebased_seconds).otherwise(seconds)
    )
