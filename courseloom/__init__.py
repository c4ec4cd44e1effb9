"""Spark jobs that build course catalogs from captured registrar pages and enrollment files."""

__version__ = "0.1.0"
