"""Streaming alerts on the live feed. Micro-batches must be processed in arrival order."""

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsift.cleaning.transform import amount_text
from cardsift.functions.clock import DAY, HOUR, export_time, utc_date
from cardsift.functions.measures import amount_ratio, is_fraud
from cardsift.functions.numbers import to_money
from cardsift.models.scorecard import with_score
from cardsift.operators.lookup import Measured, join_lookup, prune_to_batch_keys
from cardsift.operators.sequences import with_previous
from cardsift.operators.slices import Slices
from cardsift.operators.versions import first_per_key, get_latest_per_key
from cardsift.reports.amounts import RISK_THRESHOLD
from cardsift.schema import ARRIVAL_ORDER, KEY
from cardsift.session import cached, checkpointed
from cardsift.sinks.warehouse import Table
from cardsift.streaming.runner import (
    LARGE_STATE_CONF,
    start_file_sink,
    start_foreach_batch,
)

SNAPSHOT_BATCHES = 50

_WINDOW_SECONDS = 30 * 60
_SLIDE_SECONDS = 10 * 60


def alert_high_risk(
    feed: DataFrame,
    alerts: Table,
    every: str | None = None,
    threshold: Decimal = RISK_THRESHOLD,
) -> StreamingQuery:
    """Append one alert per transaction, using its first record flagged as fraud with an amount above ``threshold``."""
    high_risk = (
        feed.filter(is_fraud())
        .dropna(subset=list(KEY))
        .select(
            *KEY,
            "record_id",
            to_money(amount_text()).alias("amount"),
            "card1",
            "received_at",
        )
        .filter(F.col("amount") > threshold)
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        alerts.append_missing(
            first_per_key(batch, KEY, ARRIVAL_ORDER).withColumnRenamed(
                "received_at", "alert_at"
            ),
            KEY,
        )

    return start_foreach_batch(high_risk, alerts, write_batch, every)


def signal_card_spikes(
    feed: DataFrame,
    signals: Table,
    last_payments: Table,
    every: str | None = None,
    min_ratio: int = 10,
) -> StreamingQuery:
    """Append a signal for each payment that is at least ``min_ratio`` times the card's previous one by arrival order.

    Records are filtered to positive amounts and deduplicated by card and transaction id in the state store, keeping
    the first. Each card's latest payment is stored in ``last_payments`` rather than in per-card state, which would
    send all records of a hot key through one task. That table must be partitioned by batch id: each batch writes only
    its own cards, except for a full snapshot every ``SNAPSHOT_BATCHES`` batches, which supersedes older partitions.

    A record is out of order if a later record for the same card has already been processed. Such records are written
    to the ``late`` companion table of ``signals`` instead.
    """
    batch_col = last_payments.require_partition_column()
    records = (
        feed.dropna(subset=["card1", "transactionid"])
        .select(
            "card1",
            "transactionid",
            *ARRIVAL_ORDER,
            to_money(amount_text()).alias("amount"),
        )
        .filter(F.col("amount") > 0)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot_id = (batch_id - 1) // SNAPSHOT_BATCHES * SNAPSHOT_BATCHES
        history = (
            last_payments.read()
            .filter(F.col(batch_col).between(snapshot_id, batch_id - 1))
            .drop(batch_col)
        )
        payments = checkpointed(batch.filter("is_new").select(*records.columns))
        if batch_id:
            previous = (
                prune_to_batch_keys(history, payments, ["card1"])
                if batch_id % SNAPSHOT_BATCHES
                else history
            )
            previous = Measured.of(
                get_latest_per_key(previous, ["card1"], ARRIVAL_ORDER)
            )
            payments, late = _split_by_arrival_order(payments, previous)
            if not late.isEmpty():
                signals.companion("late").append_missing(late, ["record_id"])
            payments = checkpointed(payments.unionByName(previous.rows))

        signals.append_missing(_detect_spikes(payments, min_ratio), ["record_id"])
        latest = get_latest_per_key(payments, ["card1"], ARRIVAL_ORDER).withColumn(
            batch_col, F.lit(batch_id).cast("bigint")
        )
        last_payments.replace(
            latest, [batch_id, *range(snapshot_id - SNAPSHOT_BATCHES, snapshot_id)]
        )

    last_payments.create({**dict(records.dtypes), batch_col: "bigint"})
    # A replayed record makes the aggregation emit its payment again. Each micro-batch has a distinct timestamp, even
    # on retry, so a payment is new if and only if all its records have the same timestamp.
    timestamped = records.withColumn("seen_at", F.current_timestamp())
    is_new = F.min("seen_at") == F.max("seen_at")
    deduped = first_per_key(
        timestamped,
        ["card1", "transactionid"],
        ["seen_at", *ARRIVAL_ORDER],
        is_new.alias("is_new"),
    )
    return start_foreach_batch(
        deduped, signals, write_batch, every, "update", LARGE_STATE_CONF
    )


def find_repeated_amounts(
    feed: DataFrame,
    findings: Table,
    every: str | None = None,
    min_transactions: int = 3,
) -> StreamingQuery:
    """Upsert a finding for each 30-minute window (10-minute slide) in which a card repeatedly paid the same amount.

    Records whose event time is more than a day from their arrival time are ignored. The rest can therefore be at most
    two days out of order, after which the watermark evicts a window's state. A finding is written as soon as its count
    reaches ``min_transactions`` and updated as the count grows. ``findings`` must be partitioned; its partition column
    is set to the window's start date.
    """
    date_col = findings.require_partition_column()
    key_cols = ("window_start", "card1", "amount")
    events = (
        feed.withColumns(
            {
                "time": export_time(F.col("transactiondt")),
                "amount": to_money(amount_text()),
            }
        )
        .filter(
            F.abs(F.unix_micros("time") - F.unix_micros("received_at")) <= DAY * 10**6
        )
        .select("card1", "amount", "transactionid", "time")
        .dropna()
    )
    counts = (
        _transactions_per_window(
            _deduplicate_map_side(events).withWatermark(
                "time", f"{2 * DAY + HOUR} seconds"
            )
        )
        .filter(F.col("n_transactions") >= min_transactions)
        .withColumn(date_col, utc_date(F.col("window_start")))
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        if not findings.exists():
            findings.replace(batch)
            return
        with cached(batch):
            dates = [row[0] for row in batch.select(date_col).distinct().collect()]
            combined = (
                findings.read().filter(F.col(date_col).isin(dates)).unionByName(batch)
            )
            findings.replace(
                combined.groupBy(*key_cols, date_col).agg(
                    F.max("n_transactions").alias("n_transactions")
                ),
                dates,
            )

    return start_foreach_batch(
        counts, findings, upsert_batch, every, "update", LARGE_STATE_CONF
    )


def score_feed(
    feed: DataFrame, model_path: str, scores: Table, every: str | None = None
) -> StreamingQuery:
    """Append a saved model's fraud score for every record, including invalid ones."""
    scored = with_score(PipelineModel.load(model_path), feed)
    return start_file_sink(
        scored.select("record_id", "transactionid", "score"), scores, every
    )


def _split_by_arrival_order(
    payments: DataFrame, previous: Measured
) -> tuple[DataFrame, DataFrame]:
    """Split ``payments`` into in-order and late rows, relative to each card's last payment in ``previous``."""
    high_water_marks = previous._replace(
        rows=previous.rows.select(
            "card1", F.struct(*ARRIVAL_ORDER).alias("counted_until")
        )
    )
    joined = join_lookup(payments, high_water_marks, ["card1"])
    is_late = F.coalesce(
        F.struct(*ARRIVAL_ORDER) < F.col("counted_until"), F.lit(False)
    )
    return joined.filter(~is_late).drop("counted_until"), joined.filter(is_late).drop(
        "counted_until"
    )


def _detect_spikes(payments: DataFrame, min_ratio: int) -> DataFrame:
    amount = F.col("amount")
    prev_amount = F.col("prev_amt")
    return (
        with_previous(
            payments,
            "card1",
            Slices.of(payments, ["card1", *ARRIVAL_ORDER]),
            {"prev_amt": "amount"},
        )
        .filter(amount >= prev_amount * min_ratio)
        .select("record_id", "transactionid", "card1", amount, prev_amount)
        .withColumn("spike_ratio", amount_ratio(amount, prev_amount))
    )


def _transactions_per_window(events: DataFrame) -> DataFrame:
    """Count distinct transactions per card and amount in each non-empty sliding window.

    Windows that start in the same hour share one row of counts in both the shuffle and the state store. Before the
    aggregation, each row's window is one-hot encoded as an array that is null in all other positions. Hash partitioning
    ignores nulls, so a transaction's windows for one hour land in the same task and are partially aggregated there,
    while the transactions of a hot card are still distributed by id.
    """
    offsets = list(range(0, HOUR, _SLIDE_SECONDS))
    span_seconds = offsets[-1] + _WINDOW_SECONDS
    seconds_into_window = (
        F.unix_seconds("time") - F.unix_seconds("span.start") - F.col("offset")
    )
    one_hot = F.array(*(F.when(F.col("offset") == offset, True) for offset in offsets))
    windowed = (
        events.select(
            "*", F.window("time", f"{span_seconds} seconds", "1 hour").alias("span")
        )
        .select("*", F.explode(F.lit(offsets)).alias("offset"))
        .filter(seconds_into_window.between(0, _WINDOW_SECONDS - 1))
        .select(
            F.window_time("span").alias("last_instant"),
            "card1",
            "amount",
            "transactionid",
            one_hot.alias("marks"),
        )
    )

    hour_start = F.unix_seconds("last_instant") + 1 - span_seconds
    window_start = F.timestamp_seconds(hour_start + F.col("place") * _SLIDE_SECONDS)
    return (
        windowed.dropDuplicates()
        .groupBy("last_instant", "card1", "amount")
        .agg(
            F.array(*(F.count(F.col("marks")[i]) for i in range(len(offsets)))).alias(
                "counts"
            )
        )
        .select("*", F.posexplode("counts").alias("place", "n_transactions"))
        .filter(F.col("n_transactions") > 0)
        .select(window_start.alias("window_start"), "card1", "amount", "n_transactions")
    )


def _deduplicate_map_side(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no map-side combine, so a burst of replays would otherwise land on one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)
