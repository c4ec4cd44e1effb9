"""Readers for input tables, directories of captured files and published JSON."""
