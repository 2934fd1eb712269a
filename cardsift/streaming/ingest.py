"""Streaming ingestion of transactions.

Records can arrive months late and must not be dropped, so a watermark could never evict a key from state. Batches are
therefore deduplicated against the fact table itself, reading only the hours they affect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.cleaning.identity import join_identity
from cardsift.cleaning.screening import (
    ValidationSummary,
    filter_valid_rows,
    validate_feed,
    validate_messages,
)
from cardsift.functions.clock import STORED_PERIOD, Period
from cardsift.operators.lookup import prune_to_batch_keys
from cardsift.plans.statistics import adjust_statistics, refresh_statistics
from cardsift.reports.periods import with_month
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.quarantine import quarantine_delivery
from cardsift.sinks.warehouse import Table
from cardsift.streaming.runner import start_file_sink, start_foreach_batch


def append_feed(
    feed: DataFrame, facts: FactTable, every: str | None = None
) -> StreamingQuery:
    """Append the first valid record per key, drop duplicates and quarantine invalid records."""
    return _start_screened(feed, facts, facts.append_new, every)


def merge_feed(
    feed: DataFrame, facts: FactTable, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record per key, regardless of batch order, and keep the monthly statistics in sync.

    Each batch writes only the changed rows and adjusts the statistics by the delta between the new and old rows.
    """

    def upsert(records: DataFrame, summary: ValidationSummary) -> None:
        refresh_statistics(facts)
        if summary.rows_accepted:
            adjust_statistics(facts, facts.patch(records, summary), summary.months)

    return _start_screened(feed, facts, upsert, every)


def ingest_messages(
    messages: DataFrame,
    payments: Table,
    dead_letters: Table,
    every: str | None = None,
    period: Period = STORED_PERIOD,
) -> list[StreamingQuery]:
    """Append valid JSON messages to ``payments`` and invalid ones, with payload and reason, to ``dead_letters``."""
    validated = validate_messages(messages, period)
    rejected = validated.filter(F.col("reason").isNotNull()).select(
        "delivered.*", "reason"
    )
    return [
        start_file_sink(with_month(filter_valid_rows(validated)), payments, every),
        start_file_sink(rejected, dead_letters, every),
    ]


def enrich_feed(
    feed: DataFrame, identities: Table, target: Table, every: str | None = None
) -> StreamingQuery:
    """Join each micro-batch with the current contents of ``identities`` and write the result to ``target``.

    ``target`` must be partitioned: each batch overwrites the partition for its batch id.
    """
    batch_col = target.require_partition_column()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = join_identity(
            batch, prune_to_batch_keys(identities.read(), batch, ["transactionid"])
        )
        target.replace(
            enriched.withColumn(batch_col, F.lit(batch_id).cast("bigint")), [batch_id]
        )

    return start_foreach_batch(feed, target, write_batch, every)


def _start_screened(
    feed: DataFrame,
    facts: FactTable,
    write_valid: Callable[[DataFrame, ValidationSummary], object],
    every: str | None,
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_feed(batch, facts.period)
        write_valid(
            filter_valid_rows(validated),
            quarantine_delivery(facts, validated, "stream", f"batch-{batch_id}"),
        )

    facts.create()
    return start_foreach_batch(feed, facts.table, write_batch, every)
