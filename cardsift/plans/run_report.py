"""Run metrics that every job reports for monitoring, on success or failure."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import functions as F

from cardsift.session import create_literal_df
from cardsift.sinks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_HISTORY_COLUMNS = (
    "job string, source string, status string, rows_extracted bigint, rows_rejected bigint, rows_loaded bigint, "
    "duration_seconds double, error string, details string, logged_at timestamp"
)


@dataclass
class RunReport:
    """Metrics for a single job run; ``details`` holds the job-specific metrics."""

    job: str
    source: str
    status: str = "failed"
    rows_extracted: int = 0
    rows_rejected: int = 0
    rows_loaded: int = 0
    duration_seconds: float = 0.0
    error: str | None = None
    details: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the report as single-line JSON for logs and schedulers."""
        return json.dumps(asdict(self), default=str)


@contextmanager
def reporting(job: str, source: str) -> Iterator[RunReport]:
    """Time a job and log its report. Exceptions are re-raised with the report attached as ``run_report``."""
    report = RunReport(job, source)
    start_time = time.monotonic()
    try:
        yield report
        report.status = "success"
    except Exception as error:
        report.error = summarize_error(error)
        error.run_report = report
        raise
    finally:
        report.duration_seconds = round(time.monotonic() - start_time, 3)
        log.log(
            logging.INFO if report.status == "success" else logging.ERROR,
            "%s",
            report.to_json(),
        )


def job_history(warehouse: Warehouse) -> Table:
    """Return the audit table of job runs, creating it if needed. ``details`` is stored as JSON."""
    table = warehouse.table("job_runs")
    table.create(_HISTORY_COLUMNS)
    return table


def record_run(report: RunReport, warehouse: Warehouse) -> None:
    """Append a report to the :func:`job_history` table."""
    report_df = create_literal_df(warehouse.spark, [asdict(report)], _HISTORY_COLUMNS)
    job_history(warehouse).append(
        report_df.withColumn("logged_at", F.current_timestamp())
    )


def summarize_error(error: Exception) -> str:
    """Return the error's type and first line, without the query plan or stack trace that Spark appends."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"
