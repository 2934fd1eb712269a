"""Compare every query that has reference SQL against DuckDB, on both sample and edge-case data."""

from importlib import import_module

import pytest

from cardsift.plans.expected_sql import FILE_OUTCOMES
from cardsift.plans.queries import etl_run_metrics
from cardsift.registry import named_queries
from tests.compare import assert_matches_sql


def get_queries_with_expected_sql():
    """Yield each query paired with the SQL constant of the same name in its sibling ``expected_sql`` module."""
    for name, query in named_queries().items():
        package = query.__module__.removesuffix(".queries")
        sql_module = (
            None
            if package == "cardsift.models"
            else import_module(f"{package}.expected_sql")
        )
        if hasattr(sql_module, name.upper()):
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_expected_sql()))
def test_query_matches_expected_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_etl_run_metrics_reports_outcome_and_duration_per_file(spark, data_dir):
    metrics_df = etl_run_metrics(spark, data_dir)
    assert_matches_sql(
        metrics_df.filter("duration_seconds >= 0").drop("duration_seconds"),
        FILE_OUTCOMES,
        data_dir,
    )
