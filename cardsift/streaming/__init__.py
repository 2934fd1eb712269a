"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns the started query. By default it processes all available data and
stops; with a trigger interval in ``every``, such as ``"1 minute"``, it keeps running. Offsets and state are
checkpointed in the warehouse and all writes are idempotent, so a restart neither loses nor duplicates output.
"""
