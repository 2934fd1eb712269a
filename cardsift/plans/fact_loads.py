"""Fact table loads. All loads apply the same validation rules and quarantine rejected rows.

An *export* is unordered, so rows with the same key and conflicting values are all rejected.
A *delivery* has an arrival order, ``received_at`` then ``record_id``, which resolves such conflicts.
``load_id`` identifies a load in the quarantine. Each source is read and validated once, then staged in shared storage.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardsift.cleaning.screening import (
    ValidationSummary,
    filter_valid_rows,
    validate_transactions,
    validate_feed,
    validate_messages,
)
from cardsift.cleaning.transform import parse_export_seconds, normalize_core_names
from cardsift.errors import RejectedRowsError
from cardsift.functions.clock import Period
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.operators.versions import (
    first_per_key,
    get_latest_per_key,
    find_duplicate_keys,
)
from cardsift.plans.run_report import RunReport, reporting
from cardsift.schema import ARRIVAL_ORDER, CORE_COLUMNS, KEY, MESSAGE_SCHEMA
from cardsift.session import scratch, written
from cardsift.sinks.fact_table import DELIVERY_LINEAGE, FactTable
from cardsift.sinks.quarantine import quarantine, quarantine_delivery
from cardsift.sinks.warehouse import Mode, Warehouse
from cardsift.sources.validation import require_columns, validate_source

# Sources for a multi-source load, in priority order, and the lineage columns its target table needs.
SOURCES = ("core", "cards", "instant")
SOURCE_LINEAGE = {**DELIVERY_LINEAGE, "source": "string", "n_sources": "int"}


def import_facts(rows: DataFrame, warehouse: Warehouse) -> FactTable:
    """Initialize a warehouse's fact table from already typed and deduplicated rows, e.g. from a legacy system."""
    facts = FactTable(warehouse)
    facts.replace(rows)
    return facts


def load_export(
    export: DataFrame, facts: FactTable, load_id: str = "export", strict: bool = False
) -> RunReport:
    """Overwrite the table with an export. With ``strict``, any rejected row fails the load before the table changes."""
    with reporting("load_export", load_id) as report, scratch(facts.table.spark):
        facts.table.check_usable()
        validate_source(export)
        _replace_months(export, facts, None, strict, report)
    return report


def reload_month(
    export: DataFrame, facts: FactTable, month: date, strict: bool = False
) -> RunReport:
    """Overwrite one month's partition with its rows from the export. Other partitions are neither read nor written."""
    with reporting("reload_month", f"export-{month:%Y-%m}") as report, scratch(
        facts.table.spark
    ):
        facts.table.check_usable()
        validate_source(export)
        export, period = normalize_core_names(export), Period.month_of(month)
        month_rows = export.filter(
            period.holds_seconds(parse_export_seconds(export.schema))
        )
        _replace_months(month_rows, facts, period.months(), strict, report)
    return report


def append_delivery(
    delivery: DataFrame,
    facts: FactTable,
    load_id: str = "delivery",
    mode: Mode = Mode.APPEND,
) -> RunReport:
    """Load the earliest record for each key. In append mode, existing rows are kept and their keys are skipped."""
    with reporting("append_delivery", load_id) as report, scratch(facts.table.spark):
        facts.table.check_usable(mode)
        records, summary = receive(delivery, facts, report)
        if Mode(mode) is Mode.APPEND:
            report.rows_loaded = facts.append_new(records, summary)
        else:
            report.rows_loaded = facts.replace(
                first_per_key(records, KEY, ARRIVAL_ORDER)
            )
        report.details["rows_skipped"] = summary.rows_accepted - report.rows_loaded
    return report


def merge_delivery(
    delivery: DataFrame, facts: FactTable, load_id: str = "delivery"
) -> RunReport:
    """Upsert new and corrected transactions, keeping the latest record for each key."""
    with reporting("merge_delivery", load_id) as report, scratch(facts.table.spark):
        facts.table.check_usable()
        counts = facts.merge(*receive(delivery, facts, report))
        report.rows_loaded = counts.inserted + counts.updated
        report.details.update(counts._asdict())
    return report


def load_sources(
    export: DataFrame, feed: DataFrame, messages: DataFrame, facts: FactTable
) -> RunReport:
    """Overwrite the table with the combined core-banking export, card feed and instant-payment messages.

    Duplicate keys are resolved within each source first. The entire row then comes from the first of ``SOURCES``
    that has the key. A table with ``SOURCE_LINEAGE`` records that source and the number of sources with the key.
    """
    with reporting("load_sources", ", ".join(SOURCES)) as report, scratch(
        facts.table.spark
    ):
        facts.table.check_usable()
        validate_source(export)
        cards = validate_feed(feed, facts.period)
        require_columns(messages, MESSAGE_SCHEMA.names)
        instant = validate_messages(messages, facts.period).withColumnRenamed(
            "message_id", "record_id"
        )

        summaries = {}
        core, summaries["core"] = _screen_and_deduplicate(export, facts, "core", "core")
        candidates = core.select(*CORE_COLUMNS, F.lit("core").alias("source"))
        for name, validated in (
            ("cards", stage_records(cards)),
            ("instant", stage_records(instant)),
        ):
            summaries[name] = quarantine(facts, validated, name, name)
            candidates = candidates.unionByName(
                filter_valid_rows(validated).withColumn("source", F.lit(name)),
                allowMissingColumns=True,
            )

        observation = Observation()
        source_counts = (
            F.count_if(F.col("source") == name).alias(name) for name in SOURCES
        )
        report.rows_loaded = facts.replace(
            _deduplicate_by_source_priority(candidates).observe(
                observation, *source_counts
            )
        )
        for name, summary in summaries.items():
            report.rows_extracted += summary.rows_extracted
            report.rows_rejected += summary.rows_rejected
            report.details[name] = {
                "rows_extracted": summary.rows_extracted,
                "rows_rejected": summary.rows_rejected,
                "rows_loaded": observation.get[name],
            }
    return report


def receive(
    delivery: DataFrame, facts: FactTable, report: RunReport
) -> tuple[DataFrame, ValidationSummary]:
    """Validate a possibly empty delivery, quarantine rejected records, and return the valid ones with a summary."""
    validated = stage_records(validate_feed(delivery, facts.period))
    summary = quarantine_delivery(facts, validated, "delivery", report.source)
    report.rows_extracted, report.rows_rejected = (
        summary.rows_extracted,
        summary.rows_rejected,
    )
    report.details["months"] = summary.months
    return filter_valid_rows(validated), summary


def stage_records(validated: DataFrame) -> DataFrame:
    """Materialize validated records, keeping the raw payload only for rejected ones."""
    return written(
        validated.withColumn(
            "delivered", F.when(F.col("reason").isNotNull(), F.col("delivered"))
        )
    )


def _deduplicate_by_source_priority(candidates: DataFrame) -> DataFrame:
    """Return each key's latest record from its highest-priority source, plus ``n_sources``, in a single shuffle."""
    source_rank = F.array_position(F.lit(list(SOURCES)), F.col("source"))
    n_sources = sum(F.some(F.col("source") == name).cast("int") for name in SOURCES)
    return get_latest_per_key(
        candidates, KEY, [-source_rank, *ARRIVAL_ORDER], n_sources.alias("n_sources")
    )


def _replace_months(
    export: DataFrame,
    facts: FactTable,
    months: list[date] | None,
    strict: bool,
    report: RunReport,
) -> None:
    rows, summary = _screen_and_deduplicate(export, facts, "export", report.source)
    report.rows_extracted, report.rows_rejected = (
        summary.rows_extracted,
        summary.rows_rejected,
    )
    if strict and summary.rows_rejected:
        raise RejectedRowsError(
            f"{summary.rows_rejected} row(s) were rejected; see the quarantine of {facts.name}"
        )
    staged = facts.draft(rows)
    facts.table.publish(staged, months)
    report.rows_loaded = staged.n_rows
    report.details["rows_repeated"] = summary.rows_accepted - staged.n_rows


def _screen_and_deduplicate(
    export: DataFrame, facts: FactTable, source: str, load_id: str
) -> tuple[DataFrame, ValidationSummary]:
    """Quarantine an export's invalid and conflicting rows, and return the rest, deduplicated by key, with a summary.

    Duplicates are detected from keys and row hashes alone. If there are few, only duplicate rows are shuffled in full.
    """
    validated = written(validate_transactions(export, facts.period))
    flagged = join_lookup(
        validated,
        Measured.of(find_duplicate_keys(filter_valid_rows(validated), KEY)),
        KEY,
    )
    flagged = flagged.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("conflicting"), "key_conflict"))
    )
    unique, duplicates = (
        filter_valid_rows(flagged).filter(condition)
        for condition in ("conflicting IS NULL", "NOT conflicting")
    )
    return unique.union(duplicates.distinct()).drop("conflicting"), quarantine(
        facts, flagged, source, load_id
    )
