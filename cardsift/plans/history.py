"""SCD Type 2 history of chargebacks and corrections: every version of a transaction, with its validity interval.

The table keeps every accepted record, including replays, which have no version number. This allows a late-arriving
record to be inserted between two existing ones. Each delivery rewrites the history of its own transactions as a
patch and leaves all other transactions untouched.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.clock import STORED_PERIOD, Period
from cardsift.operators.sequences import with_next, with_previous, with_running_totals
from cardsift.operators.slices import Slices
from cardsift.plans.fact_loads import receive
from cardsift.plans.run_report import RunReport, reporting
from cardsift.reports.revisions import is_known_at
from cardsift.schema import ARRIVAL_ORDER, CORE_COLUMNS, KEY
from cardsift.session import checkpointed, scratch
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.warehouse import Mode, Warehouse

_HISTORY_LINEAGE = {
    "received_at": "timestamp",
    "record_id": "bigint",
    "version_no": "int",
    "valid_to": "timestamp",
}
_ENTRY_COLUMNS = (*CORE_COLUMNS, *ARRIVAL_ORDER)


def history_table(
    warehouse: Warehouse,
    name: str = "transaction_history",
    period: Period = STORED_PERIOD,
) -> FactTable:
    """Return the history table, which is partitioned, compacted and vacuumed like the fact table."""
    return FactTable(warehouse, name, period, _HISTORY_LINEAGE)


def initialize_history(facts: DataFrame, history: FactTable) -> None:
    """Initialize a new history table with each existing transaction as version 1."""
    history.table.check_usable(Mode.FAIL)
    history.replace(facts.select(*CORE_COLUMNS, F.lit(1).alias("version_no")))


def extend_history(
    delivery: DataFrame, history: FactTable, load_id: str = "delivery"
) -> RunReport:
    """Merge a delivery into the history. Replaying, splitting or reordering deliveries gives the same result."""
    with reporting("extend_history", load_id) as report, scratch(history.table.spark):
        history.table.check_usable()
        history.create()
        records, summary = receive(delivery, history, report)
        if summary.rows_accepted:
            existing = history.rows_near(records, summary).join(
                records.select(*KEY).distinct(), list(KEY), "left_semi"
            )
            entries = checkpointed(
                existing.select(*_ENTRY_COLUMNS)
                .union(records.select(*_ENTRY_COLUMNS))
                .distinct()
            )
            report.rows_loaded = history.overlay(_build_versions(entries))
    return report


def versions(history: FactTable) -> DataFrame:
    """Return one row per version, with its ``version_no``, originating ``record_id``, ``valid_from`` and ``valid_to``.

    Versions predating the first delivery have null ``record_id`` and ``valid_from``; current ones have null ``valid_to``.
    """
    version_rows = (
        history.read()
        .dropna(subset="version_no")
        .withColumnRenamed("received_at", "valid_from")
    )
    return version_rows.select(
        *CORE_COLUMNS, "version_no", "record_id", "valid_from", "valid_to"
    )


def known_at(history: FactTable, as_of: date | datetime) -> DataFrame:
    """Return a point-in-time snapshot of the transactions, reflecting all records received at or before ``as_of``."""
    return versions(history).filter(is_known_at(as_of))


def _build_versions(entries: DataFrame) -> DataFrame:
    """Assign a version to each entry that differs from the previous one. Slices prevent skew from heavy replays."""
    order = ("transaction", *ARRIVAL_ORDER)
    entries = entries.withColumns(
        {"transaction": F.struct(*KEY), "values": F.struct(*CORE_COLUMNS)}
    )
    compared = with_previous(
        entries, "transaction", Slices.of(entries, order), {"before": "values"}
    )
    is_replay = F.col("values").eqNullSafe(F.col("before")).alias("is_replay")
    compared = checkpointed(compared.select(*_ENTRY_COLUMNS, "transaction", is_replay))

    changes = compared.filter("NOT is_replay")
    slices = Slices.of(changes, order)
    versioned = with_running_totals(
        changes, ["transaction"], ARRIVAL_ORDER, slices, {"version_no": F.lit(1)}
    )
    end_dated = with_next(versioned, "transaction", slices, {"valid_to": "received_at"})
    return end_dated.unionByName(compared.filter("is_replay"), allowMissingColumns=True)
