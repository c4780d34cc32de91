"""Helpers for combining lists of predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions in a balanced OR tree so predicate pushdown works for long lists."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:])
