"""Month-partitioned fact table with one row per transaction ID and timestamp."""

import dataclasses
from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardsift.cleaning.screening import ValidationSummary
from cardsift.functions.clock import STORED_PERIOD, Period, in_hours, utc_month
from cardsift.operators.lookup import fits_broadcast
from cardsift.operators.versions import first_per_key, get_latest_per_key
from cardsift.schema import ARRIVAL_ORDER, CORE_COLUMNS, FACT_SCHEMA, KEY, MONTH
from cardsift.session import checkpointed
from cardsift.sinks.warehouse import StagedWrite, Warehouse

# Lineage columns: the source record of a row and the type of change it made. Null for rows loaded from an export.
DELIVERY_LINEAGE = {
    "received_at": "timestamp",
    "record_id": "bigint",
    "change_kind": "string",
}

# Most queries filter on the fraud flag or a time range. This sort order enables data skipping via Parquet statistics.
FILE_ORDER = ("isfraud", "transactiondt", "transactionid")

_KEY_BYTES = 16


class MergeCounts(NamedTuple):
    """Number of source keys that a merge inserted, updated or left unchanged."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0


class FactTable:
    """Writes validated rows sorted by ``FILE_ORDER``, touching only the affected month partitions.

    ``period`` is the time range that the table accepts, and ``lineage`` defines the columns stored in addition to
    the nine core transaction columns. A table created with ``buckets`` can be joined to deliveries of any size without
    being shuffled. That suits large nightly loads but not streaming, since each append adds a file per bucket.
    ``load_date`` sets the publication date of new table versions and defaults to today.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "fact_transactions",
        period: Period = STORED_PERIOD,
        lineage: Mapping[str, str] = DELIVERY_LINEAGE,
        buckets: int | None = None,
        load_date: date | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.period = period
        table = warehouse.table(name, partition_by=MONTH).bucketed_by(KEY, buckets)
        self.table = dataclasses.replace(
            table, sorted_by=FILE_ORDER, key=KEY, load_date=load_date
        )
        self.columns = {
            **{field.name: field.dataType.simpleString() for field in FACT_SCHEMA},
            **lineage,
        }

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.table.create({**self.columns, MONTH: "date"})

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given months."""
        df = self.table.read()
        return df if months is None else df.filter(F.col(MONTH).isin(*months))

    def months(self) -> list[date]:
        """Return the existing month partitions in ascending order."""
        return sorted(map(date.fromisoformat, self.table.partitions()))

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` without publishing them. Keys must be unique."""
        return self.table.draft(self._laid_out(rows))

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count. Keys must be unique."""
        return self.table.replace(self._laid_out(rows))

    def overlay(self, rows: DataFrame) -> int:
        """Upsert ``rows`` as a patch, without rewriting any partition, and return the row count."""
        return self.table.patch(self._laid_out(rows))

    def append_new(self, source_df: DataFrame, summary: ValidationSummary) -> int:
        """Append the earliest record for each key not yet in the table, and return the number of rows appended.

        Only existing keys within ``summary.hours`` are scanned. The operation is idempotent.
        """
        self.create()
        if not summary.rows_accepted:
            return 0
        new_df = first_per_key(source_df, KEY, ARRIVAL_ORDER)
        if set(summary.months) & set(self.months()):
            new_df = new_df.join(
                self.rows_near(source_df, summary), list(KEY), "left_anti"
            )
        return self.table.append(
            self._laid_out(new_df.withColumn("change_kind", F.lit("inserted")))
        )

    def merge(self, source_df: DataFrame, summary: ValidationSummary) -> MergeCounts:
        """Upsert the latest record for each key, rewriting the partitions in ``summary.months``.

        Existing rows from a newer record are kept, so deliveries can be replayed or merged out of order.
        """
        self.create()
        if not summary.rows_accepted:
            self.table.replace(self.read([]), [])
            return MergeCounts()
        affected_df, unaffected_df = self._split_stored(source_df, summary)
        observation = Observation()
        merged_df = (
            self._matched(affected_df, source_df, "full")
            .select(*KEY, "kind", F.coalesce("new", "old").alias("row"))
            .unionByName(
                unaffected_df.select(*KEY, self._body().alias("row")),
                allowMissingColumns=True,
            )
            .observe(
                observation,
                *(
                    F.count_if(F.col("kind") == name).alias(name)
                    for name in MergeCounts._fields
                ),
            )
        )
        self.table.replace(
            self._conformed(merged_df.select(*KEY, "row.*")), summary.months
        )
        return MergeCounts(**observation.get)

    def patch(self, source_df: DataFrame, summary: ValidationSummary) -> DataFrame:
        """Like :meth:`merge`, but write only changed rows and return their keys with ``old`` and ``new`` value structs.

        Intended for small, frequent batches. Compaction merges the patches into their month partitions.
        """
        self.create()
        changes_df = checkpointed(
            self._matched(
                self.rows_near(source_df, summary), source_df, "right"
            ).dropna(subset="new")
        )
        self.overlay(changes_df.select(*KEY, "new.*"))
        return changes_df.drop("kind")

    def rows_near(self, source_df: DataFrame, summary: ValidationSummary) -> DataFrame:
        """Return candidate matches within ``summary.hours``, including every existing row with a source key."""
        affected_df, _ = self._split_stored(source_df, summary)
        return affected_df.filter(in_hours("transactiondt", summary.hours))

    def _matched(
        self, target_df: DataFrame, source_df: DataFrame, how: str
    ) -> DataFrame:
        """Join target and source by key into ``old``, ``new`` (null unless it applies) and the change ``kind``."""
        latest_df = self._laid_out(
            get_latest_per_key(source_df, KEY, ARRIVAL_ORDER)
        ).select(*KEY, self._body().alias("new"))
        value_cols = [name for name in CORE_COLUMNS if name not in KEY]
        in_source = F.col("new").isNotNull()
        is_new_key = F.col("old").isNull()
        should_upsert = in_source & (
            is_new_key | (_fields("new", ARRIVAL_ORDER) > _fields("old", ARRIVAL_ORDER))
        )
        change_kind = (
            F.when(is_new_key, "inserted")
            .when(
                should_upsert
                & (_fields("new", value_cols) != _fields("old", value_cols)),
                "updated",
            )
            .when(in_source, "unchanged")
        )
        return (
            target_df.select(*KEY, self._body().alias("old"))
            .join(latest_df, list(KEY), how)
            .withColumn("kind", change_kind)
            .withColumn(
                "new",
                F.when(
                    should_upsert, F.col("new").withField("change_kind", F.col("kind"))
                ),
            )
        )

    def _split_stored(
        self, source_df: DataFrame, summary: ValidationSummary
    ) -> tuple[DataFrame, DataFrame]:
        """Split the existing rows in ``summary.months`` into those that may match a source key and those that do not.

        A delivery mostly falls in one month, with a few corrections for many others. The keys of those low-volume
        months are broadcast, so a few records never trigger a shuffle of a whole partition, and the scan for matching
        rows is pruned to the hours present in the source.
        """
        broadcast_months = (
            [] if self.table.buckets else _select_broadcast_months(source_df, summary)
        )
        target_df = self.read(summary.months)
        in_broadcast_months = F.col(MONTH).isin(broadcast_months)
        if not broadcast_months:
            return target_df, target_df.limit(0)
        keys_df = F.broadcast(
            source_df.filter(
                utc_month(F.col("transactiondt")).isin(broadcast_months)
            ).select(*KEY)
        )
        in_source_hours = in_hours("transactiondt", summary.hours)
        affected_df = target_df.filter(in_broadcast_months & in_source_hours).join(
            keys_df, list(KEY), "left_semi"
        )
        if len(broadcast_months) < len(summary.months):
            affected_df = affected_df.unionByName(
                target_df.filter(~in_broadcast_months)
            )
        return affected_df, target_df.filter(in_broadcast_months).join(
            keys_df, list(KEY), "left_anti"
        )

    def _body(self) -> Column:
        return F.struct(*(name for name in self.columns if name not in KEY))

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return self.table.by_bucket(self._conformed(rows))

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table's column order and types, filling missing columns with null."""
        cast_exprs = (
            f"CAST({name if name in rows.columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        )
        return rows.selectExpr(*cast_exprs).withColumn(
            MONTH, utc_month(F.col("transactiondt"))
        )


def _select_broadcast_months(
    source_df: DataFrame, summary: ValidationSummary
) -> list[date]:
    """Select months in ascending order of record count while their combined keys fit in a broadcast."""
    if fits_broadcast(summary.rows_accepted, summary.rows_accepted * _KEY_BYTES):
        return summary.months
    monthly_counts = (
        source_df.groupBy(utc_month(F.col("transactiondt"))).count().collect()
    )
    counts, months = zip(*sorted((count, month) for month, count in monthly_counts))
    return [
        month
        for month, total in zip(months, accumulate(counts))
        if fits_broadcast(total, total * _KEY_BYTES)
    ]


def _fields(struct_col: str, field_names: Collection[str]) -> Column:
    return F.struct(*(f"{struct_col}.{name}" for name in field_names))
