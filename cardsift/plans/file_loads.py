"""Batch loading of delivered CSV files. Each file is either loaded in full or rejected."""

import time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardsift.cleaning.transform import cast_transactions
from cardsift.plans.run_report import RunReport, reporting
from cardsift.schema import CATEGORIES
from cardsift.session import checkpointed
from cardsift.sinks.warehouse import Mode, Table
from cardsift.sources.delivered_files import (
    extract_fields,
    file_layouts,
    classify_file_failures,
)


def load_delivered_files(
    files: DataFrame, lines: DataFrame, target: Table, run_log: Table
) -> RunReport:
    """Append valid files to ``target`` and log the outcome of every file in ``run_log``.

    Files already logged as loaded are skipped, and rejected files are retried. All files share one run, so
    they log the same duration. If a run fails before writing the log, the next run appends only the missing lines.
    """
    with reporting("load_delivered_files", "delivered files") as report:
        start_time = time.monotonic()
        target.check_usable(Mode.APPEND)
        run_log.check_usable(Mode.APPEND)
        if run_log.exists():
            files = files.join(
                run_log.read().filter(F.col("status") == "success"),
                "file_id",
                "left_anti",
            )

        layouts = file_layouts(lines)
        file_results = checkpointed(classify_file_failures(files, lines, layouts))
        valid_layouts = layouts.rows.join(
            file_results.filter(F.col("failure").isNull()), "file_id", "left_semi"
        )
        rows = _typed_rows(extract_fields(lines, layouts._replace(rows=valid_layouts)))
        report.rows_loaded = target.append_missing(rows, ["file_id", "line_no"])

        observation = Observation()
        metrics = F.sum("rows_extracted").alias("rows"), F.count("failure").alias(
            "refused"
        )
        n_files = run_log.append(
            _build_file_metrics(file_results, time.monotonic() - start_time).observe(
                observation, *metrics
            )
        )
        report.rows_extracted = observation.get["rows"] or 0
        report.details = {
            "files_loaded": n_files - observation.get["refused"],
            "files_refused": observation.get["refused"],
        }
    return report


def _typed_rows(fields: DataFrame) -> DataFrame:
    """Cast extracted fields to their target types, leaving categorical columns null if the file lacks them."""
    categories = {
        name: F.when(F.col("places")[name] > 0, F.col(name)) for name in CATEGORIES
    }
    return cast_transactions(fields).withColumns(categories).drop("places")


def _build_file_metrics(file_results: DataFrame, duration_seconds: float) -> DataFrame:
    is_valid = F.col("failure").isNull()
    return file_results.select(
        "file_id",
        "source",
        F.when(is_valid, "success").otherwise("failed").alias("status"),
        "failure",
        "rows_extracted",
        F.when(is_valid, F.col("rows_extracted")).otherwise(0).alias("rows_loaded"),
        F.lit(round(duration_seconds, 3)).alias("duration_seconds"),
        F.current_timestamp().alias("logged_at"),
    )
