"""Joins against lookups whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup (taxonomy, indicator list, top-k list) is copied
# to every executor; a larger one is joined by a shuffle instead.
MAX_LOOKUP_ROWS = 100_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a lookup that
    has grown large costs no full scan. A lookup over the bound is returned
    unmarked and joined by a shuffle, where adaptive execution splits skewed
    keys.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
