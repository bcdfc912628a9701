"""Broadcasts behind a check of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_few(rows: DataFrame, most: int) -> DataFrame:
    """Offer ``rows`` for a broadcast if there are at most ``most``; else joins shuffle them.

    Counts the rows, so pass a table that is stored already.
    """
    return F.broadcast(rows) if rows.count() <= most else rows
