"""Readers for Parquet tables, CSV exports, delivered files and payment messages."""
