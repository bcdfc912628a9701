"""Data-quality and profiling jobs over the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import profile as P
from cardlens.sources.tables import (
    KEY,
    TEST_IDENTITY,
    TEST_TRANSACTION,
    TRAIN_IDENTITY,
    TRAIN_TRANSACTION,
    distinct_by_key,
    labelled_by_columns,
    read_table,
)

log = logging.getLogger(__name__)

KEYED_TABLES = (TRAIN_TRANSACTION, TEST_TRANSACTION, TRAIN_IDENTITY, TEST_IDENTITY)


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """TransactionID values breaking the primary-key rule (repeated or NULL) in each table."""
    parts = []
    for name in KEYED_TABLES:
        found = P.key_violations(read_table(spark, base_dir, name), KEY)
        parts.append(found.select(F.lit(name).alias("table_name"), KEY, "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, TransactionID, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY TransactionID
HAVING sum(c) > 1 OR TransactionID IS NULL"""
    for t in KEYED_TABLES
)


def identity_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity rows describing no transaction of their own period (dropped by a left join)."""
    parts = []
    for period, tx_name, id_name in (("train", TRAIN_TRANSACTION, TRAIN_IDENTITY), ("test", TEST_TRANSACTION, TEST_IDENTITY)):
        ident = read_table(spark, base_dir, id_name).where(F.col(KEY).isNotNull())
        counts = ident.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        tx_ids = read_table(spark, base_dir, tx_name).select(KEY)
        orphans = counts.join(tx_ids, on=KEY, how="left_anti")
        parts.append(orphans.select(F.lit(period).alias("period"), KEY, "n_rows"))
    return parts[0].unionByName(parts[1])


IDENTITY_ORPHANS_SQL = """
SELECT 'train' AS period, TransactionID, count(*) AS n_rows FROM train_identity
WHERE TransactionID IS NOT NULL AND TransactionID NOT IN (SELECT TransactionID FROM train_transaction WHERE TransactionID IS NOT NULL)
GROUP BY TransactionID
UNION ALL
SELECT 'test', TransactionID, count(*) FROM test_identity
WHERE TransactionID IS NOT NULL AND TransactionID NOT IN (SELECT TransactionID FROM test_transaction WHERE TransactionID IS NOT NULL)
GROUP BY TransactionID
"""


def type_narrowing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest numeric type of every numeric column of the four raw tables, with bytes saved.

    One aggregate pass per table; each column whose type changes is logged.
    """
    rows = []
    for name in KEYED_TABLES:
        for p in P.narrowing_plan(read_table(spark, base_dir, name)):
            if p["narrowed_type"] != p["source_type"]:
                log.info("%s.%s: %s -> %s", name, p["column_name"], p["source_type"], p["narrowed_type"])
            rows.append((name, p["column_name"], p["source_type"], p["min_value"], p["max_value"],
                         p["narrowed_type"], p["bytes_before"], p["bytes_after"]))
    schema = ("table_name string, column_name string, source_type string, min_value double, max_value double, "
              "narrowed_type string, bytes_before bigint, bytes_after bigint")
    return spark.createDataFrame(rows, schema)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, distinct values, filled and missing counts of every column of the merged labelled table."""
    return P.profile(labelled_by_columns(spark, base_dir))


def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent values of every column of the merged labelled table."""
    return P.top_values(labelled_by_columns(spark, base_dir), n=5)


def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions per distinct amount, most frequent first."""
    tx = distinct_by_key(read_table(spark, base_dir, TRAIN_TRANSACTION).select(KEY, "TransactionAmt"))
    hist = tx.where(F.col("TransactionAmt").isNotNull()).groupBy("TransactionAmt").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return hist.orderBy(F.col("n_rows").desc(), F.col("TransactionAmt").asc())


AMOUNT_HISTOGRAM_SQL = """
SELECT TransactionAmt, count(*) AS n_rows FROM (SELECT DISTINCT TransactionID, TransactionAmt FROM train_transaction)
WHERE TransactionAmt IS NOT NULL GROUP BY TransactionAmt ORDER BY n_rows DESC, TransactionAmt ASC
"""


_MERGED_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM train_transaction) t
LEFT JOIN (SELECT DISTINCT * FROM train_identity) i USING (TransactionID)
"""
_TYPES_SQL = """
SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                    WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name IN ('train_transaction', 'train_identity')
GROUP BY ALL
"""
COLUMN_PROFILE_SQL = f"""
WITH m AS ({_MERGED_SQL}),
mv AS (SELECT COLUMNS(*)::VARCHAR FROM m),
u AS (UNPIVOT mv ON COLUMNS(*) INTO NAME column_name VALUE v),
s AS (SELECT column_name, count(DISTINCT v) AS n_distinct, count(v) AS n_non_null FROM u GROUP BY column_name),
n AS (SELECT count(*) AS total FROM m)
SELECT t.column_name, t.data_type, coalesce(s.n_distinct, 0) AS n_distinct, coalesce(s.n_non_null, 0) AS n_non_null,
       n.total - coalesce(s.n_non_null, 0) AS n_null, n.total AS n_total,
       coalesce(s.n_non_null, 0) / n.total AS non_null_ratio
FROM ({_TYPES_SQL}) t CROSS JOIN n LEFT JOIN s USING (column_name)
"""
TOP_VALUES_SQL = f"""
WITH m AS ({_MERGED_SQL}),
mv AS (SELECT COLUMNS(*)::VARCHAR FROM m),
u AS (UNPIVOT mv ON COLUMNS(*) INTO NAME column_name VALUE v),
t AS (SELECT * FROM ({_TYPES_SQL})),
c AS (SELECT column_name, v, count(*) AS n_rows FROM u GROUP BY ALL),
typed AS (SELECT c.column_name, CASE WHEN t.data_type = 'string' THEN v END AS value_text,
                 CASE WHEN t.data_type <> 'string' THEN CAST(v AS DOUBLE) END AS value_num, n_rows
          FROM c JOIN t USING (column_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name
                                   ORDER BY n_rows DESC, value_num ASC NULLS LAST, value_text ASC NULLS LAST) AS rank
      FROM typed)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value_text, value_num, n_rows FROM r WHERE rank <= 5
"""


def _numeric_columns(table: str) -> list[tuple[str, str]]:
    """Numeric columns of the raw tables with their Spark type names, in table order."""
    if table.endswith("transaction"):
        head = [("TransactionID", "bigint")] + ([("isFraud", "bigint")] if table.startswith("train") else [])
        cols = head + [("TransactionDT", "bigint"), ("TransactionAmt", "double"), ("card1", "bigint")]
        cols += [(c, "double") for c in ("card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2")]
        cols += [(f"C{i}", "double") for i in range(1, 15)] + [(f"D{i}", "double") for i in range(1, 16)]
        return cols + [(f"V{i}", "double") for i in range(1, 340)]
    ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13, 14, 17, 18, 19, 20, 21, 22, 24, 25, 26, 32]
    return [("TransactionID", "bigint")] + [(f"id_{i:02d}", "double") for i in ids]


def _type_narrowing_sql() -> str:
    parts = []
    for t in KEYED_TABLES:
        cols = _numeric_columns(t)
        casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c, _ in cols)
        names = ", ".join(c for c, _ in cols)
        types = ", ".join(f"('{c}', '{ty}', {i})" for i, (c, ty) in enumerate(cols))
        parts.append(f"""
SELECT '{t}' AS table_name, c.name AS column_name, c.type AS source_type, s.lo AS min_value, s.hi AS max_value,
       CASE WHEN c.type = 'double' THEN (CASE WHEN coalesce(s.lossy, 0) = 0 THEN 'float' ELSE 'double' END)
            WHEN s.lo IS NULL OR (s.lo >= -128 AND s.hi <= 127) THEN 'tinyint'
            WHEN s.lo >= -32768 AND s.hi <= 32767 THEN 'smallint'
            WHEN s.lo >= -2147483648 AND s.hi <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrowed_type,
       n.rows * 8 AS bytes_before, c.i AS ord
FROM (VALUES {types}) c(name, type, i)
CROSS JOIN (SELECT count(*) AS rows FROM {t}) n
LEFT JOIN (
  SELECT column_name, min(v) AS lo, max(v) AS hi,
         count(*) FILTER (WHERE abs(CAST(CAST(v AS FLOAT) AS DOUBLE) - v) > 1e-6 * abs(v)) AS lossy
  FROM (UNPIVOT (SELECT {casts} FROM {t}) ON {names} INTO NAME column_name VALUE v) GROUP BY column_name
) s ON s.column_name = c.name""")
    union = " UNION ALL ".join(parts)
    return f"""
WITH p AS ({union})
SELECT table_name, column_name, source_type, min_value, max_value, narrowed_type, CAST(bytes_before AS BIGINT) AS bytes_before,
       CAST(bytes_before / 8 * CASE narrowed_type WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4
                                                  WHEN 'float' THEN 4 ELSE 8 END AS BIGINT) AS bytes_after
FROM p
"""


TYPE_NARROWING_SQL = _type_narrowing_sql()
