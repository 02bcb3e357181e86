"""Telling a table that doesn't exist yet from one that can't be read."""

from __future__ import annotations

from pyspark.errors import AnalysisException


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored under its path."""
    return error.getCondition() == "PATH_NOT_FOUND"
