"""Registry of the reports and queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cardsift.models.odds import fraud_odds
from cardsift.reports import amounts, periods, segments, sequences, sketches, views

# Reports whose only required input is a fact table DataFrame.
FACT_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "fraud_summary": views.fraud_summary,
    "fraud_by_card": views.fraud_by_card,
    "high_value_fraud": views.high_value_fraud,
    "avg_fraud_amount_by_month": periods.avg_fraud_amount_by_month,
    "daily_fraud_exposure": periods.daily_fraud_exposure,
    "fraud_by_hour_weekday": periods.fraud_by_hour_weekday,
    "high_risk_count": amounts.high_risk_count,
    "risk_threshold_sweep": amounts.risk_threshold_sweep,
    "high_value_summary": amounts.high_value_summary,
    "high_value_fraud_by_segment": amounts.high_value_fraud_by_segment,
    "amount_outliers": amounts.amount_outliers,
    "top_fraud_per_month": amounts.top_fraud_per_month,
    "repeated_amounts": amounts.repeated_amounts,
    "amount_histogram": amounts.amount_histogram,
    "lag_spike": sequences.lag_spike,
    "lead_probe": sequences.lead_probe,
    "running_fraud": sequences.running_fraud,
    "fraud_spike_top20": sequences.top_fraud_spikes,
    "dashboard_cross_filter": segments.dashboard_cross_filter,
    "fraud_trend_by_card": segments.fraud_trend_by_card,
    "fraud_rate_alerts": segments.fraud_rate_alerts,
    "fraud_by_email_domain": segments.fraud_by_email_domain,
    "approx_high_value_fraud": sketches.approx_high_value_fraud,
    "approx_amount_quantiles": sketches.approx_amount_quantiles,
    "approx_frequent_amounts": sketches.approx_frequent_amounts,
    "fraud_odds_model": fraud_odds,
}

_QUERY_PACKAGES = ("sources", "cleaning", "plans", "reports", "streaming", "models")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [
        import_module(f"cardsift.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
