"""Outputs for downstream consumers: catalog views for dashboards and the review queue for case management."""

from decimal import Decimal

from pyspark.sql import DataFrame

from cardsift.plans.run_report import RunReport, reporting
from cardsift.reports import views
from cardsift.reports.amounts import RISK_THRESHOLD, high_risk_cases
from cardsift.schema import KEY
from cardsift.sinks.fact_table import FactTable
from cardsift.sinks.warehouse import Mode, Table


def publish_views(facts: FactTable) -> list[str]:
    """Create or replace the three fraud views in the table's warehouse, and return their fully qualified names.

    These catalog views reference the table by name, so they reflect all subsequent loads.
    """
    facts.create()
    view_names = [facts.warehouse.qualified(name) for name in views.VIEW_DEFINITIONS]
    for name, definition in zip(view_names, views.VIEW_DEFINITIONS.values()):
        facts.table.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {definition.format(facts=facts.table.name)}"
        )
    return view_names


def publish_functions(facts: FactTable) -> None:
    """Create or replace the table functions ``month_stats(day)`` and ``high_risk_count(threshold)``.

    Their unqualified names resolve when the warehouse is the current database, as it is in scripts.
    """
    facts.create()
    for signature, definition in views.TABLE_FUNCTIONS.items():
        facts.table.spark.sql(
            f"CREATE OR REPLACE FUNCTION {facts.warehouse.database}.{signature} RETURNS TABLE "
            f"RETURN {definition.format(facts=facts.table.name)}"
        )


def queue_for_review(
    facts: DataFrame, queue: Table, threshold: Decimal = RISK_THRESHOLD
) -> RunReport:
    """Append fraudulent transactions with amounts above ``threshold`` that are not already in the queue."""
    with reporting("queue_for_review", queue.name) as report:
        queue.check_usable(Mode.APPEND)
        cases = high_risk_cases(facts, threshold)
        report.rows_extracted = cases.count()
        # Rebalance to avoid small files: cases are rare, so each scan task would otherwise write a tiny file.
        report.rows_loaded = queue.append_missing(cases.hint("rebalance"), KEY)
        report.details = {"threshold": threshold, "flagged": report.rows_extracted}
    return report
