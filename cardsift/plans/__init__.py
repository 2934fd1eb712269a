"""Scheduled batch jobs that read sources, write warehouse tables and report run metrics."""
