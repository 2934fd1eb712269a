"""Fact table maintenance: reprocessing quarantined records and compacting files."""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.cleaning.screening import filter_valid_rows, validate_feed
from cardsift.plans.run_report import RunReport, reporting
from cardsift.schema import MONTH
from cardsift.session import configured
from cardsift.sinks.fact_table import FILE_ORDER, FactTable
from cardsift.sinks.quarantine import (
    stage_quarantine,
    quarantine_table,
    quarantined_records,
)

TARGET_FILE_BYTES = 256 << 20
# Each file is sorted by a single task, and a row is about ten times larger in memory than in Parquet.
TARGET_FILE_ROWS = 1_500_000

# By default, a union of identically partitioned inputs assigns the same partition of every input to one task.
_NO_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def readmit(
    facts: FactTable,
    load_id: str,
    repair: Callable[[DataFrame], DataFrame] | None = None,
) -> RunReport:
    """Revalidate a delivery's quarantined records, after a ``repair`` or for a longer period, and merge the valid ones.

    Records keep their original arrival order, so they never overwrite a later correction. Invalid records stay
    quarantined in their original form. The quarantine is updated only after the merge, so a failure loses no records.
    """
    with reporting("readmit", load_id) as report:
        facts.table.check_usable()
        rejected_df = quarantined_records(facts, load_id)
        validated_df = validate_feed(
            repair(rejected_df) if repair else rejected_df,
            facts.period,
            ("source", "record"),
        )
        with_payload_df = validated_df.withColumn("delivered", F.parse_json("record"))
        staged_rejects, summary = stage_quarantine(
            facts, with_payload_df, F.col("source"), load_id
        )
        counts = facts.merge(filter_valid_rows(validated_df).drop("record"), summary)
        quarantine_table(facts).publish(staged_rejects, [load_id])

        report.rows_extracted, report.rows_rejected = (
            summary.rows_extracted,
            summary.rows_rejected,
        )
        report.rows_loaded = counts.inserted + counts.updated
        report.details = {"months": summary.months, **counts._asdict()}
    return report


def file_layout(facts: FactTable) -> DataFrame:
    """Return the physical row count, file count and size of each monthly partition, without reading data columns."""
    facts.create()
    files_df = (
        facts.table.live()
        .stored()
        .groupBy(MONTH, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files_df.groupBy(MONTH).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("file_size").alias("n_bytes"),
    )


def compact(
    facts: FactTable,
    file_bytes: int = TARGET_FILE_BYTES,
    file_rows: int = TARGET_FILE_ROWS,
) -> RunReport:
    """Compact monthly partitions that have patches or too many files, typically from appends and streaming writes.

    The target is one file per bucket for bucketed tables, and otherwise enough files to keep each within roughly
    ``file_bytes`` and ``file_rows``. A partition is rewritten once it has one excess file per bucket or per
    ``file_bytes``. Each output file is written by its own task. Unbucketed data is range-partitioned by fraud flag and
    timestamp, so searches can skip entire files.
    """
    with reporting("compact", facts.name) as report, configured(
        facts.table.spark, _NO_UNION_PARTITIONING_CONF
    ):
        facts.table.check_usable()
        buckets, dfs = facts.table.buckets, {}
        patched_months = {
            part.partition for part in facts.table.parts() if part.is_patch
        }
        for month, n_rows, n_files, n_bytes in file_layout(facts).collect():
            excess_threshold = buckets.number if buckets else ceil(n_bytes / file_bytes)
            target_files = (
                buckets.number
                if buckets
                else ceil(max(n_bytes / file_bytes, n_rows / file_rows))
            )
            if (
                n_files >= target_files + excess_threshold
                or str(month) in patched_months
            ):
                df = facts.read([month])
                dfs[month] = (
                    facts.table.by_bucket(df)
                    if buckets
                    else df.repartitionByRange(target_files, *FILE_ORDER)
                )
        if dfs:
            report.rows_extracted = report.rows_loaded = facts.table.replace(
                reduce(DataFrame.union, dfs.values()), dfs
            )
        report.details["months"] = sorted(dfs)
    return report
