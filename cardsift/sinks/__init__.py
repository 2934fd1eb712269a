"""Data sinks: warehouse tables, the fact table, the quarantine and external databases."""
