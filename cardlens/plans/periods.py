"""Jobs that compare or join the labelled and the scoring period: drift, coverage, ingest and stored encoders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators import profile as P
from cardlens.operators.encoders import encode_values, extend_values, fit_values
from cardlens.plans.common import KEY_SOURCE_COLUMNS, both_periods_sql, crossed_key_sql, with_crossed_keys
from cardlens.plans.encodings import FIRST_SEEN_COLUMNS, FIRST_SEEN_ID, FIRST_SEEN_TX
from cardlens.plans.training import fresh_location
from cardlens.session import cut_lineage, store_columns
from cardlens.sources.tables import (
    KEY,
    LABEL,
    SPLIT,
    TRAIN_TRANSACTION,
    distinct_by_key,
    identity_columns,
    period_transactions,
    read_table,
    transactions,
)

# ----------------------------------------------------------------- category drift
DRIFT_TX = ("ProductCD", *[f"card{i}" for i in range(1, 7)], "addr1", "addr2", "P_emaildomain", "R_emaildomain", *[f"M{i}" for i in range(1, 10)])
DRIFT_ID = (*[f"id_{i}" for i in range(12, 39)], "DeviceType", "DeviceInfo")


def category_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each category value occurs in the labelled and in the scoring period.

    One row per column and value found in either period: its share of all transactions
    of each period (0 where it doesn't occur) and the change between them.
    """
    rows = transactions(spark, base_dir, DRIFT_TX, DRIFT_ID)
    totals = {r[SPLIT]: r["count"] for r in transactions(spark, base_dir, []).groupBy(SPLIT).count().collect()}
    cells = P.long_values(rows, [*DRIFT_TX, *DRIFT_ID], keep=[SPLIT])
    number, text = F.col("value_num"), F.col("value_text")
    counts = cells.where(number.isNotNull() | text.isNotNull()).groupBy("column_name", "value_text", "value_num").agg(
        *(F.count_if(F.col(SPLIT) == split).alias(f"n_{split}") for split in (0, 1))
    )
    shares = [F.col(f"n_{split}") / F.lit(max(totals.get(split, 0), 1)) for split in (0, 1)]
    return counts.select(
        "column_name",
        text.alias("text_value"),
        number.alias("number_value"),
        shares[0].alias("share_train"),
        shares[1].alias("share_test"),
        (shares[1] - shares[0]).alias("change"),
    )


DRIFT_TEXT = {"ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", *[f"M{i}" for i in range(1, 10)], "DeviceType", "DeviceInfo"}
DRIFT_TEXT |= {f"id_{i}" for i in (12, 15, 16, 23, *range(27, 32), *range(33, 39))}


def _drift_sql() -> str:
    def shares(column: str) -> str:
        values = f"{column}, NULL::DOUBLE" if column in DRIFT_TEXT else f"NULL::VARCHAR, {column}::DOUBLE"
        train, test = (f"count(*) FILTER (split = {n}) / (SELECT count(*) FROM t WHERE split = {n})" for n in (0, 1))
        return f"SELECT '{column}', {values}, {train}, {test}, {test} - {train} FROM t WHERE {column} IS NOT NULL GROUP BY {column}"

    rows = both_periods_sql(", ".join(DRIFT_TX), ", ".join(f"i.{c}" for c in DRIFT_ID))
    found = " UNION ALL ".join(shares(c) for c in (*DRIFT_TX, *DRIFT_ID))
    return f"WITH t AS ({rows}), d(column_name, text_value, number_value, share_train, share_test, change) AS ({found}) SELECT * FROM d"


CATEGORY_DRIFT_SQL = _drift_sql()


# ----------------------------------------------------------------- coverage
PRODUCT_C = "ProductCD = 'C'"


def coverage_where(spark: SparkSession, base_dir: str, condition: str | Column = PRODUCT_C) -> DataFrame:
    """How many labelled transactions that meet ``condition`` have a value in each column.

    ``column_name, total, filled, ratio``, also for columns without any value; without
    such transactions the ratio is NULL.  A condition that is NULL isn't met.
    """
    rows = distinct_by_key(read_table(spark, base_dir, TRAIN_TRANSACTION).where(condition))
    counts = rows.agg(F.count("*").alias("total"), *(F.count(c).alias(f"n_{c}") for c in rows.columns))
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("filled")) for c in rows.columns))
    found = counts.select("total", F.explode(cells).alias("cell"))
    return found.select("cell.column_name", "total", "cell.filled", F.try_divide("cell.filled", "total").alias("ratio"))


# ----------------------------------------------------------------- ingest
def ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each period's transactions with their identity facts, in the narrowest types that fit both.

    The tables ``split-0`` and ``split-1`` below ``out_dir`` (by default a new folder in the
    warehouse) have the same columns and types; the label is 0 where it isn't known.
    Returns one row per table and column, read from the stored tables: ``split,
    column_name, stored_type, n_rows, n_filled, min_value, max_value``.
    """
    out_dir = out_dir or fresh_location(spark, "ingested")
    rows = store_columns(transactions(spark, base_dir, None, identity_columns(spark, base_dir)))
    rows = rows.withColumn(LABEL, F.coalesce(LABEL, F.lit(0).cast("bigint")))
    columns = [c for c in rows.columns if c != SPLIT]
    narrow, _ = P.narrow_types(rows.select(*columns, F.col(SPLIT).cast("string").alias(SPLIT)))
    report = []
    for split in (0, 1):
        path = f"{out_dir}/{SPLIT}-{split}"
        narrow.where(F.col(SPLIT) == str(split)).drop(SPLIT).write.parquet(path)
        stored = spark.read.parquet(path)
        ranges = P.column_ranges(stored, [f.name for f in stored.schema.fields if P.is_numeric(f.dataType)])
        texts = [c for c in columns if c not in ranges]
        filled = stored.agg(F.count("*").alias("rows"), *(F.count(c).alias(c) for c in texts)).first()
        for field in stored.schema.fields:
            found = ranges.get(field.name, {"present": filled[field.name] if field.name in texts else 0, "lo": None, "hi": None})
            kind = field.dataType.simpleString()
            report.append((split, field.name, kind, filled["rows"], found["present"], found["lo"], found["hi"]))
    schema = "split int, column_name string, stored_type string, n_rows bigint, n_filled bigint, min_value double, max_value double"
    return spark.createDataFrame(report, schema)


# ----------------------------------------------------------------- stored encoders
def _category_rows(spark: SparkSession, base_dir: str, split: int) -> DataFrame:
    rows = period_transactions(spark, base_dir, split, [*KEY_SOURCE_COLUMNS, *FIRST_SEEN_TX], list(FIRST_SEEN_ID))
    return cut_lineage(with_crossed_keys(rows).select(KEY, *FIRST_SEEN_COLUMNS))


def stored_encoders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit codes and shares on the labelled period, store them, then encode and add the scoring period.

    Two runs of a pipeline in one job.  The first writes the ``labelled-values`` table
    below ``out_dir`` (by default a new folder in the warehouse).  The second knows the
    labelled period from that table alone: it writes ``all-values``, where new values
    have codes after the old ones, and ``scoring-codes``, the scoring transactions with
    each column's code and share.  Returns ``all-values``.
    """
    out_dir = out_dir or fresh_location(spark, "encoders")
    columns = list(FIRST_SEEN_COLUMNS)
    fit_values(_category_rows(spark, base_dir, 0), columns, KEY).write.parquet(f"{out_dir}/labelled-values")
    scoring = _category_rows(spark, base_dir, 1)
    extend_values(spark.read.parquet(f"{out_dir}/labelled-values"), scoring, columns, KEY).write.parquet(f"{out_dir}/all-values")
    values = spark.read.parquet(f"{out_dir}/all-values")
    encode_values(scoring, columns, KEY, values).write.parquet(f"{out_dir}/scoring-codes")
    return values


def _encoders_sql() -> str:
    def values(column: str) -> str:
        old = f"(SELECT {column} AS value, min(TransactionID) AS f, count(*) AS n FROM t WHERE split = 0 AND {column} IS NOT NULL GROUP BY 1)"
        new = f"(SELECT {column} AS value, min(TransactionID) AS f FROM t WHERE split = 1 AND {column} IS NOT NULL GROUP BY 1)"
        return f"""
SELECT '{column}', value, row_number() OVER (ORDER BY f) - 1, n / (SELECT count(*) FROM t WHERE split = 0), false FROM {old}
UNION ALL SELECT '{column}', value, row_number() OVER (ORDER BY f) - 1 + (SELECT count(*) FROM {old}), NULL, true
FROM {new} WHERE value NOT IN (SELECT value FROM {old})"""

    rows = both_periods_sql(", ".join(dict.fromkeys([*KEY_SOURCE_COLUMNS, *FIRST_SEEN_TX])), ", ".join(f"i.{c}" for c in FIRST_SEEN_ID))
    found = " UNION ALL ".join(values(c) for c in FIRST_SEEN_COLUMNS)
    return f"WITH tx AS ({rows}), t AS (SELECT *, {crossed_key_sql()} FROM tx), d(column_name, value, code, share, is_new) AS ({found}) SELECT * FROM d"


STORED_ENCODERS_SQL = _encoders_sql()

# How many columns of the labelled transactions have a value, among those of one product.
COVERAGE_WHERE_SQL = """
WITH t AS (SELECT DISTINCT * FROM train_transaction WHERE ProductCD = 'C'),
names AS (SELECT unnest(array_agg(column_name)) AS column_name FROM (DESCRIBE train_transaction)),
cells AS (SELECT column_name, count(*) AS filled FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM t) ON COLUMNS(*) INTO NAME column_name VALUE v) GROUP BY 1)
SELECT column_name, (SELECT count(*) FROM t) AS total, coalesce(filled, 0) AS filled,
    coalesce(filled, 0) / nullif((SELECT count(*) FROM t), 0) AS ratio
FROM names LEFT JOIN cells USING (column_name)
"""
