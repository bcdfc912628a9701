"""Jobs that choose columns before training: by correlation and by power over time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.scalars import month_index
from cardlens.operators import blend as B
from cardlens.operators import profile as P
from cardlens.operators.running import sums_before
from cardlens.session import store_columns
from cardlens.sources.tables import KEY, LABEL, TIME, TRAIN_TRANSACTION, distinct_by_key, merged_labelled, read_table

MONTH = "DT_M"
V_COLUMNS = tuple(f"V{i}" for i in range(1, 340))
CORRELATION_LIMIT = 0.75


# ----------------------------------------------------------------- power by month
def feature_auc_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each numeric column alone separates the two labels, month by month.

    One row per month and numeric column of the labelled transactions and their identity
    facts: ``n_ones`` and ``n_zeros`` count the transactions with a value by label, and
    ``auc`` is the share of their pairs in which label 1 has the higher value, equal ones
    counting one half.  It is NULL where a label has no value.
    """
    rows = merged_labelled(spark, base_dir)
    numeric = [f.name for f in rows.schema.fields if P.is_numeric(f.dataType) and f.name not in (KEY, TIME, LABEL)]
    return auc_by_group(rows.withColumn(MONTH, month_index(TIME)), numeric, LABEL, MONTH)


def auc_by_group(rows: DataFrame, columns: Sequence[str], label: str, group: str) -> DataFrame:
    """``group, column_name, n_ones, n_zeros, auc`` of every numeric column in every group."""
    cells = P.value_counts_long(rows, columns, keep=[group, label])
    filled = F.col("value_num").isNotNull()

    def rows_of(value: int) -> Column:
        return F.sum(F.when(filled & (F.col(label) == value), F.col("n_rows")).otherwise(0))

    values = cells.groupBy(group, "column_name", "value_num", "value_int").agg(rows_of(1).alias("ones"), rows_of(0).alias("zeros"))
    ordered = sums_before(values, [group, "column_name"], ["value_num", "value_int"], {"lower_zeros": "zeros"})
    won = F.col("ones") * (F.col("lower_zeros") + F.col("zeros") / 2)
    totals = ordered.groupBy(group, "column_name").agg(
        F.sum("ones").alias("n_ones"), F.sum("zeros").alias("n_zeros"), F.sum(won).alias("won")
    )
    pairs = F.col("n_ones").cast("double") * F.col("n_zeros")
    return totals.select(group, "column_name", "n_ones", "n_zeros", F.try_divide("won", pairs).alias("auc"))


def _auc_sql() -> str:
    ids = [f"id_{i:02d}" for i in (*range(1, 12), 13, 14, *range(17, 23), 24, 25, 26, 32)]
    columns = [*(f"card{i}" for i in (1, 2, 3, 5)), "TransactionAmt", "addr1", "addr2", "dist1", "dist2"]
    columns += [*(f"C{i}" for i in range(1, 15)), *(f"D{i}" for i in range(1, 16)), *V_COLUMNS, *ids]
    doubles = ", ".join(f"{c}::DOUBLE AS {c}" for c in columns)
    return f"""
WITH t AS (
  SELECT CAST((year(clock) - 2017) * 12 + month(clock) AS INTEGER) AS DT_M, {LABEL} AS label, {doubles}
  FROM (SELECT DISTINCT *, TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT) AS clock FROM train_transaction)
  LEFT JOIN (SELECT DISTINCT * FROM train_identity) USING (TransactionID)),
cells AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN ({", ".join(columns)}))),
n AS (SELECT DT_M, column_name, v, count(*) FILTER (label = 1 AND v IS NOT NULL) AS ones,
             count(*) FILTER (label = 0 AND v IS NOT NULL) AS zeros FROM cells GROUP BY ALL),
r AS (SELECT *, sum(zeros) OVER (PARTITION BY DT_M, column_name ORDER BY v NULLS FIRST) - zeros / 2 AS beaten FROM n)
SELECT DT_M, column_name, CAST(sum(ones) AS BIGINT) AS n_ones, CAST(sum(zeros) AS BIGINT) AS n_zeros,
       sum(ones * beaten) / nullif(sum(ones) * sum(zeros), 0) AS auc
FROM r GROUP BY DT_M, column_name
"""


FEATURE_AUC_BY_MONTH_SQL = _auc_sql()


# ----------------------------------------------------------------- columns by correlation
def v_column_selection(spark: SparkSession, base_dir: str, limit: float = CORRELATION_LIMIT) -> DataFrame:
    """Which of the V columns to load, as the others follow from them.

    ``column_name, n_distinct, kept, represented_by``; see :func:`select_columns`.
    """
    rows = distinct_by_key(read_table(spark, base_dir, TRAIN_TRANSACTION).select(KEY, *V_COLUMNS))
    return select_columns(rows.drop(KEY), V_COLUMNS, limit)


def select_columns(rows: DataFrame, columns: Sequence[str], limit: float) -> DataFrame:
    """Keep the columns that no column kept before them can stand for.

    Columns with more distinct values come first, ties in the given order.  A kept column
    stands for another if it has a value wherever the other has one and their absolute
    correlation there is above ``limit``.  A column with fewer than two distinct values
    is never kept and nothing stands for it.  Only one cell per pair of columns reaches
    the driver.
    """
    rows = store_columns(rows)
    distinct = {r["column_name"]: r["n_distinct"] for r in P.profile(rows).select("column_name", "n_distinct").collect()}
    n_distinct = [distinct.get(c, 0) for c in columns]
    cells = B.pairwise_moments(rows, columns).select("a", "b", "n", B.correlation_expr().alias("r")).toPandas()
    shared, r = np.zeros((2, len(columns), len(columns)))
    shared[cells["a"], cells["b"]] = cells["n"]
    r[cells["a"], cells["b"]] = cells["r"].astype(float).fillna(0.0).abs()
    stands_for = (shared == np.diag(shared)) & (r > limit)

    kept: list[int] = []
    found = []
    for c in sorted(range(len(columns)), key=lambda i: -n_distinct[i]):
        varied = n_distinct[c] > 1
        by = next((k for k in kept if stands_for[k, c]), c) if varied else None
        if by == c:
            kept.append(c)
        found.append((columns[c], n_distinct[c], by == c, None if by is None else columns[by]))
    return rows.sparkSession.createDataFrame(found, "column_name string, n_distinct bigint, kept boolean, represented_by string")
