"""Transaction search for fraud investigators."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import Period
from cardsift.reports.periods import period_scan
from cardsift.schema import CORE_COLUMNS


@dataclass(frozen=True)
class SearchCriteria:
    """Optional filters, combined with AND. A null value never matches a filter on its column."""

    isfraud: int | None = None
    period: Period | None = None
    above: Decimal | None = None
    network: str | None = None


def search(facts: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Return the transactions that match ``criteria``.

    All filters are pushed down to the scan. On a fact table, partition pruning limits it to the period's months.
    Loads sort files by fraud flag and time, so Parquet statistics skip most non-matching rows in those partitions.
    """
    matches = (
        period_scan(facts, criteria.period)
        if criteria.period
        else facts.select(*CORE_COLUMNS)
    )
    if criteria.isfraud is not None:
        matches = matches.filter(F.col("isfraud") == criteria.isfraud)
    if criteria.above is not None:
        matches = matches.filter(F.col("transactionamt") > criteria.above)
    if criteria.network is not None:
        matches = matches.filter(F.col("card4") == criteria.network)
    return matches
