"""Running values and earlier-and-higher counts within groups of any number and size.

A window per group sends a group to one task, however large it is.  Here the rows are
dealt by ranges of (group, order) instead, so that a large group spans several ranges.
Each range works alone; only what the last group of a range hands on to the next range
is added afterwards, which is at most one small row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import cut_lineage

_RANGE = "_range"


def sums_before(df: DataFrame, group: Sequence[str], order_by: Sequence[str], sums: Mapping[str, str], latest: Mapping[str, str] | None = None) -> DataFrame:
    """Add, per row, sums and the largest value over the earlier rows of its group.

    ``sums`` and ``latest`` map new columns to the columns they read: a sum is 0 and a
    largest value NULL for the first row of a group.  ``order_by`` (ascending, NULLs
    first) must tell the rows of a group apart.
    """
    latest = latest or {}
    group, reads = list(group), {**sums, **latest}
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that every later step sees the same ranges.
    dealt = cut_lineage(df.repartitionByRange(ranges, *group, *order_by).withColumn(_RANGE, F.spark_partition_id()))

    def total(name: str) -> Column:
        return F.sum(reads[name]) if name in sums else F.max(reads[name])

    earlier = Window.partitionBy(_RANGE, *group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    within = dealt.withColumns({name: total(name).over(earlier) for name in reads})

    carried = _carried(dealt.groupBy(_RANGE, *group).agg(*(total(name).alias(name) for name in reads)), group, list(sums), list(latest))
    joined = within.alias("w").join(F.broadcast(carried.alias("c")), [F.col(f"w.{c}").eqNullSafe(F.col(f"c.{c}")) for c in (_RANGE, *group)], "left")
    added = {name: F.coalesce(f"w.{name}", F.lit(0)) + F.coalesce(f"c.{name}", F.lit(0)) for name in sums}
    added |= {name: F.greatest(f"w.{name}", f"c.{name}") for name in latest}
    return joined.select(*(F.col(f"w.{c}") for c in df.columns), *(value.alias(name) for name, value in added.items()))


def _carried(totals: DataFrame, group: list[str], sums: list[str], latest: list[str]) -> DataFrame:
    """What the first group of each range has gathered in earlier ranges.

    Only the first and the last group of each range reach the driver.
    """
    names = [*sums, *latest]
    edges = totals.groupBy(_RANGE).agg(
        F.min(F.struct(*group)).alias("first"), F.max(F.struct(F.struct(*group).alias("group"), *names)).alias("last")
    )
    open_group, gathered, rows = None, {}, []
    for edge in sorted(edges.collect(), key=lambda e: e[_RANGE]):
        if edge["first"] == open_group:
            rows.append((edge[_RANGE], *open_group, *(gathered[n] for n in names)))
        last = edge["last"]
        if last["group"] != open_group:
            open_group, gathered = last["group"], {n: last[n] for n in names}
            continue
        for n in names:
            known = [v for v in (gathered[n], last[n]) if v is not None]
            gathered[n] = (sum(known) if n in sums else max(known)) if known else None
    return totals.sparkSession.createDataFrame(rows, totals.select(_RANGE, *group, *names).schema)


def count_earlier_higher(df: DataFrame, key: str, group: str, position: str, value: str, out: str) -> DataFrame:
    """``key, out``: how many rows of the group have a smaller ``position`` and a higher ``value``.

    ``position`` numbers the moments of a group from 0; rows of one moment share it and
    don't count for each other.  Two positions differ first in one binary digit, 0 in the
    earlier one, and agree in all higher digits.  So each row is listed once per digit
    with its higher digits, and among those that agree, a row with a 1 counts the higher
    values with a 0.  That takes rows times digits, never pairs of rows.  Rows without a
    counterpart may be missing from the result; a NULL value counts nowhere.
    """
    digits = df.groupBy(group).agg(F.max(position).alias("_last")).where("_last > 0")
    digits = digits.select(group, F.length(F.bin("_last")).alias("_digits"))
    rows = df.where(F.col(value).isNotNull()).select(key, group, position, (-F.col(value)).alias("_falling"))
    listed = rows.join(digits, group).withColumn("_digit", F.explode(F.sequence(F.lit(0), F.col("_digits") - 1)))
    one = F.expr(f"shiftright({position}, _digit) & 1")
    listed = listed.select(
        key, group, "_digit", F.expr(f"shiftright({position}, _digit + 1)").alias("_agreed"), "_falling", (1 - one).alias("_earlier")
    )
    # Among equal values the later rows stand first, so that they count no equal one.
    counted = sums_before(listed, [group, "_digit", "_agreed"], ["_falling", "_earlier", key], {"_higher": "_earlier"})
    return counted.where(F.col("_earlier") == 0).groupBy(key).agg(F.sum("_higher").alias(out))
