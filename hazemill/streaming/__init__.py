"""Structured Streaming jobs.

Each job takes streaming DataFrames and a warehouse, and returns a writer that checkpoints
to that warehouse. The caller sets a trigger and starts the query.

Watermarks cannot be used because readings arrive up to a year late and must not be dropped.
Small aggregates are therefore kept in Spark's state store. State that grows with the readings
is kept in partitioned tables, where a micro-batch touches only its own day or month partitions.
Spark may replay a micro-batch after a failure, so every write is idempotent.
"""
