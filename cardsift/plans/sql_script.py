"""Run a user-supplied SQL script against a warehouse, with audit logging."""

import logging
import re
import time
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.errors import ScriptError
from cardsift.plans.run_report import summarize_error
from cardsift.session import create_literal_df
from cardsift.sinks.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

# Semicolons inside comments, string literals and quoted identifiers do not terminate a statement.
_NESTED_COMMENT = r"/\*(?!\+).*?\*/"
_COMMENT = rf"--[^\n]*|/\*(?>{_NESTED_COMMENT}|.)*?\*/"
_QUOTED = r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT_FRAGMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
# Nor do semicolons inside BEGIN ... END. A block's END appears between semicolons, with an optional label.
_BLOCK_START = re.compile(r"\s*BEGIN\b")
# Inside a block, BEGIN opens a nested block only where a statement can start. Elsewhere it is an identifier.
_STATEMENT_PREFIX = (
    r"\A|:|\b(?:BEGIN|ATOMIC|THEN|ELSE|DO|LOOP|REPEAT|HANDLER\s+FOR\b.*?)\s"
)
_BLOCK_PREFIX = re.compile(
    rf"(?:{_STATEMENT_PREFIX})(?=\s*BEGIN\b(?!\s+(?:WHEN|ELSE)\b))", re.DOTALL
)
_BLOCK_END = re.compile(
    r"(?:\A|\bBEGIN\b)\s*END(?:\s+(?!(?:IF|CASE|WHILE|LOOP|REPEAT|FOR)\b)\w+)?\s*\Z"
)

_LOG_COLUMNS = (
    "run_id string, statement_no int, statement string, status string, n_rows bigint, result_path string, "
    "error string, duration_seconds double"
)


def split_statements(script: str) -> list[str]:
    """Split a script into non-empty statements, treating a ``BEGIN ... END`` block as one statement."""
    statements, depth = [], 0
    for fragment in _STATEMENT_FRAGMENT.findall(script):
        masked = re.sub(
            f"({_COMMENT})|{_QUOTED}",
            lambda m: " " if m[1] else " _ ",
            fragment,
            flags=re.DOTALL,
        ).upper()
        if depth:
            statements[-1] += f";{fragment}"
        elif masked.strip():
            statements.append(fragment)
        if depth or _BLOCK_START.match(masked):
            depth += len(_BLOCK_PREFIX.findall(masked)) - bool(
                _BLOCK_END.search(masked)
            )
    return [statement.strip() for statement in statements]


def script_log(warehouse: Warehouse) -> Table:
    """Return the table that logs the outcome of every statement passed to :func:`run_script`."""
    return warehouse.table("sql_script_log")


def run_script(script: str, warehouse: Warehouse) -> DataFrame:
    """Run the statements in order, with the warehouse as the current database, and return their log.

    Query results are written as Parquet, with numeric suffixes on duplicate column names, and the output path is
    logged. Execution stops at the first failure: it is logged, the remaining statements are logged as skipped, and
    :class:`ScriptError` is raised. Earlier statements are not rolled back.
    """
    spark, run_id = warehouse.spark, uuid4().hex
    entries = [
        {
            "run_id": run_id,
            "statement_no": number,
            "statement": statement,
            "status": "skipped",
        }
        for number, statement in enumerate(split_statements(script), start=1)
    ]
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(warehouse.database)
    try:
        for entry in entries:
            _run_statement(entry, warehouse)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
        script_log(warehouse).append(create_literal_df(spark, entries, _LOG_COLUMNS))
    return script_log(warehouse).read().filter(F.col("run_id") == run_id)


def _run_statement(entry: dict, warehouse: Warehouse) -> None:
    spark = warehouse.spark
    start_time = time.monotonic()
    try:
        result_df = spark.sql(entry["statement"])
        if result_df.columns:
            path = f"{warehouse.folder}/script_results/{entry['run_id']}/{entry['statement_no']}"
            result_df = result_df.toDF(*_unique_names(result_df.columns))
            result_df.write.parquet(path)
            entry.update(
                result_path=path,
                n_rows=spark.read.schema(result_df.schema).parquet(path).count(),
            )
        entry.update(status="success")
    except Exception as error:
        entry.update(status="failed", error=summarize_error(error))
        raise ScriptError(
            f"Statement {entry['statement_no']} failed: {entry['error']}"
        ) from error
    finally:
        entry.update(duration_seconds=round(time.monotonic() - start_time, 3))
        log.info(
            "Statement %d: %s after %.3f s",
            entry["statement_no"],
            entry["status"],
            entry["duration_seconds"],
        )


def _unique_names(names: list[str]) -> list[str]:
    """Add suffixes to duplicate column names: ``id``, ``id`` becomes ``id``, ``id_2``. Case-insensitive, like Spark."""
    unique_names = {}
    for name in names:
        candidates = (
            name,
            *(f"{name}_{suffix}" for suffix in range(2, len(names) + 1)),
        )
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in unique_names
        )
        unique_names[unique_name.lower()] = unique_name
    return list(unique_names.values())
