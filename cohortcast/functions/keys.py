"""Predicates on key columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
