"""Group transforms: a group's statistic given back to every row of the group.

Statistics are computed with one ``groupBy(...).agg(...)`` per key (partial
aggregation on the map side, so a key holding a third of all rows still
spreads over every task) and joined back on the key.  Adaptive execution
broadcasts the aggregate when it turns out small and splits skewed join
partitions otherwise.  Unordered whole-partition windows are avoided because
they load a whole group into one task.

A NULL key gives NULL statistics unless ``null_safe`` is set, in which case
missing parts of a key form a group of their own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def join_back(
    rows: DataFrame, stats: DataFrame, by: str | Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left-join per-key ``stats`` to ``rows`` on the key columns ``by``."""
    keys = _keys(by)
    if not null_safe:
        return rows.join(stats, on=keys, how="left")
    renamed = stats.select(*[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(renamed, on=cond, how="left").drop(*[f"_k_{k}" for k in keys])


def aggregate(rows: DataFrame, by: Sequence[str], aggs: Mapping[str, Column], distinct: Mapping[str, str]) -> DataFrame:
    """One row per key with ``aggs`` and, for each name in ``distinct``, the distinct values of its column.

    Counting distinct values lists every row once per column.  That is done apart, as otherwise
    each of these listings would carry room for all other aggregates.  Keys must not be NULL.
    """
    stats = [rows.groupBy(*by).agg(*[expr.alias(name) for name, expr in aggs.items()])] if aggs else []
    if distinct:
        stats.append(rows.groupBy(*by).agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in distinct.items()]))
    return reduce(lambda a, b: a.join(b, list(by)), stats)


def group_stats(
    rows: DataFrame,
    by: str | Sequence[str],
    aggs: Mapping[str, Column],
    null_safe: bool = False,
    source: DataFrame | None = None,
    distinct: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs`` (name -> aggregate expression) by key ``by``.

    ``source`` is the frame the statistics are computed on (default ``rows``).
    When several statistics are attached one after another, pass the same
    base frame each time: aggregating the already-joined frame would nest
    every earlier join inside each new aggregate.  ``distinct`` maps further
    names to columns whose distinct values are counted (not with ``null_safe``).
    """
    keys = _keys(by)
    source = rows if source is None else source
    if not null_safe:
        # Rows with a missing key part cannot match in the join; leave them out of the aggregate.
        source = source.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    stats = aggregate(source, keys, aggs, distinct or {})
    return join_back(rows, stats, keys, null_safe=null_safe)


def group_count(
    rows: DataFrame, by: str | Sequence[str], out: str, null_safe: bool = False, source: DataFrame | None = None
) -> DataFrame:
    """Rows sharing this row's key (frequency encoding); never NULL with ``null_safe``."""
    return group_stats(rows, by, {out: F.count(F.lit(1))}, null_safe=null_safe, source=source)


def standardize(x: Column, mean: Column, std: Column, tol: float = 1e-3) -> Column:
    """``(x - mean) / std``; 0 when the spread is below ``tol``; NULL for a one-row group."""
    return F.when(std.isNull(), F.lit(None).cast("double")).when(std < tol, F.lit(0.0)).otherwise((x - mean) / std)


def share_within(rows: DataFrame, value: str, by: str, out: str) -> DataFrame:
    """Share of the ``by`` group's rows (NULL values included) that hold this row's ``value``.

    The rows are aggregated once per ``(by, value)``; group totals come from
    that small table, not from a second pass over the rows.
    """
    pairs = rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("_pair_n"))
    totals = pairs.groupBy(by).agg(F.sum("_pair_n").alias("_group_n"))
    shares = (
        pairs.where(F.col(value).isNotNull())
        .join(totals, on=by, how="inner")
        .select(by, value, (F.col("_pair_n") / F.col("_group_n")).alias(out))
    )
    return rows.join(shares, on=[by, value], how="left")
