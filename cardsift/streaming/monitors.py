"""Streaming aggregations that maintain running totals.

They use no watermark, so late rows are always counted. Their state is one row per day or hour, small enough to
overwrite the whole target table after every micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsift.reports.periods import daily_totals
from cardsift.reports.quality import hourly_quality
from cardsift.sinks.warehouse import Table
from cardsift.streaming.runner import SMALL_STATE_CONF, start_foreach_batch


def maintain_daily_totals(
    facts: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain daily fraud totals for newly stored transactions; ``summary_from_daily_totals`` rolls them up."""
    return _publish(daily_totals(facts), target, every)


def monitor_quality(
    feed: DataFrame, target: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of missing keys, invalid amounts and null categories to catch silent upstream failures."""
    return _publish(hourly_quality(feed), target, every)


def _publish(totals: DataFrame, target: Table, every: str | None) -> StreamingQuery:
    return start_foreach_batch(
        totals,
        target,
        lambda batch, _: target.replace(batch),
        every,
        "complete",
        SMALL_STATE_CONF,
    )
