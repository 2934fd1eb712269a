"""Fraud model training, scoring, backtesting and explainability."""
