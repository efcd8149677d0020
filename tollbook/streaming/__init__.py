"""Structured Streaming jobs that update tables incrementally as payments arrive.

A stream reads the files under `<source>/<table>.parquet`, or a streaming DataFrame passed in a
mapping. By default it processes all available data and returns its table; a rerun with the same
output folder resumes where it left off. With `poll_seconds` it keeps running. Watermarks are not
used, because corrections can arrive weeks late and must still be applied.

Per-payment state is kept in Spark's state store (see `state`). Large tables are published as
incremental changes and read through `live_tables`.
"""
