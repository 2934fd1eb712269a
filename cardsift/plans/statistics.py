"""Materialized monthly fraud statistics for a fact table.

Each row stores a digest of the partition it was computed from. Rows left stale by an interrupted run or another load
can therefore be detected and recomputed, and all others can be updated incrementally from a batch's changes.
"""

from collections import defaultdict
from collections.abc import Collection
from datetime import date
from hashlib import sha256
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.measures import percentage, total_amount
from cardsift.reports.periods import monthly_fraud_metrics
from cardsift.schema import KEY, MONTH
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.warehouse import Table

_ADDITIVE_METRICS = ("total_transactions", "total_fraud", "fraud_amt")


def statistics_table(facts: FactTable) -> Table:
    """Return the table of monthly volume, fraud count, rate and amount, with each partition's digest as ``state``."""
    return facts.warehouse.table(f"{facts.name}_monthly", partition_by=MONTH)


def refresh_statistics(facts: FactTable, months: Collection[date] = ()) -> None:
    """Recompute the statistics for ``months`` and any stale months, reading only those partitions."""
    table = statistics_table(facts)
    digests = _get_month_digests(facts)
    stored_digests = (
        dict(table.read().select(MONTH, "state").collect()) if table.exists() else {}
    )
    months_to_refresh = {
        *months,
        *(month for month, _ in digests.items() ^ stored_digests.items()),
    }
    if months_to_refresh or not table.exists():
        table.replace(
            _with_state(monthly_fraud_metrics(facts.read(months_to_refresh)), digests),
            months_to_refresh,
        )


def adjust_statistics(
    facts: FactTable, changes: DataFrame, months: Collection[date]
) -> None:
    """Incrementally update the statistics for ``months`` with the ``changes`` from a :meth:`FactTable.patch`.

    The statistics must have been up to date before the patch.
    """
    table = statistics_table(facts)
    old, new = (
        monthly_fraud_metrics(changes.dropna(subset=side).select(*KEY, f"{side}.*"))
        for side in ("old", "new")
    )
    stored_df = table.read().filter(F.col(MONTH).isin(*months)).drop("state")
    union_df = stored_df.unionByName(new).unionByName(
        old.withColumns({c: -F.col(c) for c in _ADDITIVE_METRICS})
    )
    stats_df = union_df.groupBy(MONTH).agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("total_fraud").alias("total_fraud"),
        percentage(F.sum("total_fraud"), F.sum("total_transactions")).alias(
            "fraud_rate_pct"
        ),
        total_amount("fraud_amt").alias("fraud_amt"),
    )
    table.replace(_with_state(stats_df, _get_month_digests(facts)), months)


def _get_month_digests(facts: FactTable) -> dict[date, str]:
    """Hash each month's segment names. Segments are immutable, so the digest identifies the partition's contents."""
    segments_by_month = defaultdict(str)
    for part in facts.table.parts():
        segments_by_month[date.fromisoformat(part.partition)] += part.segment
    return {
        month: sha256(names.encode()).hexdigest()[:16]
        for month, names in segments_by_month.items()
    }


def _with_state(stats_df: DataFrame, digests: dict[date, str]) -> DataFrame:
    digest_map = F.create_map(*map(F.lit, chain.from_iterable(digests.items()))).cast(
        "map<date, string>"
    )
    return stats_df.withColumn("state", F.try_element_at(digest_map, MONTH))
