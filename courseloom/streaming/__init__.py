"""Structured Streaming jobs that incrementally update versioned tables.

The jobs use no watermarks, so late data is never dropped. Each stores its offsets, state and
tables under one output directory and commits micro-batch n as version n of its tables, which
makes replaying a batch after a restart idempotent.
"""
