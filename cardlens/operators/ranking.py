"""Distributed running totals and dense positions over an ordered table.

Label codes in first-appearance order, exact equal-count bins and the ROC
area all need the position of a row in a global order.  A global window
(``row_number() over (order by ...)``) would send every row to one task, so
the order is cut into buckets instead:

1. draw a bounded sample of the sort keys (at most ``30 x buckets`` rows) and
   pick ``buckets - 1`` boundaries on the driver; they enter the plan as
   literals, so every recomputation assigns rows to the same bucket;
2. compute each row's running total inside its bucket (a window per bucket,
   bounded by the bucket's size);
3. total every bucket - a table of at most ``buckets x groups`` rows - and
   turn the totals into per-bucket offsets;
4. add the offset back through a broadcast of that small table.

The result does not depend on the input partitioning.  ``order_by`` together
with ``partition_by`` must identify rows uniquely for the order to be total.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cmp_to_key

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import cut_lineage

_BUCKET = "_bucket"
_SAMPLE_PER_BUCKET = 30


def _cmp_nulls_first(a, b) -> int:
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return -1
        if y is None:
            return 1
        return -1 if x < y else 1
    return 0


def _bucket_column(df: DataFrame, key_names: Sequence[str], buckets: int, seed: int) -> Column:
    """Deterministic bucket index of each row from sampled, literal boundaries."""
    if buckets <= 1:
        return F.lit(0)
    key = F.struct(*[F.col(c) for c in key_names])
    n = df.count()
    if n == 0:
        return F.lit(0)
    fraction = min(1.0, _SAMPLE_PER_BUCKET * buckets / n)
    sample = [tuple(r) for r in df.select(*key_names).sample(False, fraction, seed).collect()]
    sample.sort(key=cmp_to_key(_cmp_nulls_first))
    picks = []
    for i in range(1, buckets):
        if not sample:
            break
        b = sample[min(len(sample) - 1, i * len(sample) // buckets)]
        if not picks or picks[-1] != b:
            picks.append(b)
    if not picks:
        return F.lit(0)
    types = [df.schema[c].dataType for c in key_names]
    bounds = F.array(
        *[F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(b, types, key_names)]) for b in picks]
    )
    return F.size(F.filter(bounds, lambda b: b < key))


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str | Column | None = None,
    partition_by: Sequence[str] = (),
    out: str = "running_total",
    buckets: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add ``out`` = inclusive running sum of ``weight`` (1 per row by default).

    The sum runs over rows of the same ``partition_by`` group in ascending
    ``order_by`` order (NULLs first).  ``partition_by`` should have few
    distinct values (periods, column names); each group may hold any number
    of rows.  ``order_by`` are column names.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input (distinct values with counts) is read by the sampling jobs and
    # by both branches below: materialise it once instead of recomputing it
    # from the raw rows three times.
    df = cut_lineage(df)
    w_col = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    order_cols = [F.col(c) for c in order_by]
    part_cols = [F.col(c) for c in partition_by]

    bucket = _bucket_column(df, [*partition_by, *order_by], n, seed)
    bucketed = df.withColumn("_w", w_col.cast("bigint") if weight is None else w_col).withColumn(_BUCKET, bucket)
    # Stored, so that the bucket is a plain column: the optimizer can otherwise derive
    # a filter on the offsets below from order columns that they have not got.
    bucketed = cut_lineage(bucketed)

    inner = Window.partitionBy(F.col(_BUCKET), *part_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = bucketed.withColumn("_local", F.sum("_w").over(inner))

    # One row per (bucket, group): its total and the sum over all earlier buckets.
    totals = bucketed.groupBy(_BUCKET, *partition_by).agg(F.sum("_w").alias("_bucket_total"))
    before = Window.partitionBy(*part_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET, *partition_by, F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    # At most buckets x groups rows: a bounded broadcast.
    joined = local.join(F.broadcast(offsets), on=[_BUCKET, *partition_by], how="inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_w", "_local", "_offset", _BUCKET)


def dense_position(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    out: str = "position",
) -> DataFrame:
    """0-based position of each row in ``order_by`` order within ``partition_by``."""
    ranked = running_total(df, order_by, None, partition_by, out="_pos1")
    return ranked.withColumn(out, (F.col("_pos1") - 1).cast("bigint")).drop("_pos1")
