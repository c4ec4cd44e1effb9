"""Fixtures for the corpus tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def larger_dir(sample_dir):
    """Return the path of a sample dataset with enough labels to measure model accuracy."""
    return str(Path(sample_dir).with_name("sf0.1"))
