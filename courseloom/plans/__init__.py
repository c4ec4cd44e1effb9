"""Batch jobs that read inputs, write to a destination folder and are safe to rerun."""
