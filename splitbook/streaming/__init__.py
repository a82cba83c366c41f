"""Structured Streaming jobs over landed exports.

Exports arrive as Parquet files in landing order under one folder (or glob).
Each job reads them with a declared schema, checkpoints its progress, and can
be stopped and restarted without losing or repeating an export. Event times
are wall-clock values; watermarks treat them as UTC instants, so run these
jobs in a UTC session.
"""
