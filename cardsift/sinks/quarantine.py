"""Quarantine table that stores rejected rows in their raw form, with the rejection reason.

Rows are partitioned by load ID. An export overwrites its target table, so its rejected rows overwrite that load ID's
partition. A delivery is incremental, so its rejected records are appended to those of earlier deliveries with the same
load ID. In both cases, a rerun creates no duplicates.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardsift.cleaning.screening import ValidationSummary
from cardsift.errors import SourceError
from cardsift.functions.clock import JSON_TIMESTAMP_OPTIONS, unix_hour
from cardsift.schema import CORE_COLUMNS
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.warehouse import StagedWrite, Table

_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in CORE_COLUMNS),
        "received_at timestamp",
        "record_id bigint",
    ]
)


def quarantine_table(fact_table: FactTable) -> Table:
    """Return a fact table's quarantine table, with ``source``, ``reason``, ``record`` (JSON) and ``load_id``."""
    return fact_table.warehouse.table(
        f"{fact_table.name}_quarantine", partition_by="load_id"
    )


def quarantine(
    fact_table: FactTable, validated_df: DataFrame, source: str, load_id: str | Column
) -> ValidationSummary:
    """Quarantine the rejected rows of ``validated_df`` and compute its validation summary in the same pass.

    Pass a column as ``load_id`` to quarantine rows from multiple loads at once.
    """
    staged, summary = stage_quarantine(fact_table, validated_df, source, load_id)
    quarantine_table(fact_table).publish(
        staged, [load_id] if isinstance(load_id, str) else []
    )
    return summary


def quarantine_delivery(
    fact_table: FactTable, validated_df: DataFrame, source: str, load_id: str
) -> ValidationSummary:
    """Like :func:`quarantine`, but keep the existing records for ``load_id`` and append only new ones."""
    table = quarantine_table(fact_table)
    staged, summary = stage_quarantine(fact_table, validated_df, source, load_id)
    if load_id in table.partitions():
        existing_df = table.read().filter(F.col("load_id") == load_id)
        table.append(table.drafted(staged).join(existing_df, "record", "left_anti"))
        table.discard(staged)
    else:
        table.publish(staged, [load_id])
    return summary


def stage_quarantine(
    fact_table: FactTable,
    validated_df: DataFrame,
    source: str | Column,
    load_id: str | Column,
) -> tuple[StagedWrite, ValidationSummary]:
    """Like :func:`quarantine`, but only stage the rejected rows so the caller can publish them later."""
    is_rejected = F.col("reason").isNotNull()
    observation = Observation()
    observed_df = validated_df.select(
        F.lit(source).alias("source"),
        "reason",
        F.when(is_rejected, F.to_json("delivered", JSON_TIMESTAMP_OPTIONS)).alias(
            "record"
        ),
        F.lit(load_id).alias("load_id"),
        F.when(~is_rejected, unix_hour(F.col("transactiondt"))).alias("hour"),
    ).observe(
        observation,
        F.count("*").alias("rows_extracted"),
        F.count("reason").alias("rows_rejected"),
        F.array_join(F.collect_set("hour").cast("array<string>"), " ").alias("hours"),
    )
    staged = quarantine_table(fact_table).draft(
        observed_df.filter(is_rejected).drop("hour")
    )
    metrics = observation.get
    return staged, ValidationSummary(
        metrics["rows_extracted"],
        metrics["rows_rejected"],
        sorted(map(int, metrics["hours"].split())),
    )


def quarantined_records(fact_table: FactTable, load_id: str) -> DataFrame:
    """Read a delivery's rejected records, with core fields as strings alongside ``source`` and ``record``."""
    table = quarantine_table(fact_table)
    if not table.exists():
        raise SourceError(f"Nothing has been loaded into {fact_table.name}")
    quarantined_df = table.read().filter(F.col("load_id") == load_id)
    parsed_df = quarantined_df.select(
        "source",
        "record",
        F.inline(
            F.array(F.from_json("record", _RECORD_SCHEMA, JSON_TIMESTAMP_OPTIONS))
        ),
    )
    if parsed_df.dropna(subset="record_id").isEmpty() and not quarantined_df.isEmpty():
        raise SourceError(
            f"{load_id} was no delivery of numbered records; repair its source and load that again"
        )
    return parsed_df
