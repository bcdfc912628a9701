"""Row-wise features: keys, time, amount, dictionary codes and text parsing.

These jobs are pure projections over the distinct transactions of both
periods (and their identity rows): no aggregation, a single pipelined stage
after the de-duplicating exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions import scalars as S
from cardlens.functions.vocab import MAP_CODE_COLUMNS
from cardlens.operators.encoders import collapse_rare, map_encode
from cardlens.plans.common import KEY_SOURCE_COLUMNS, both_periods_sql, crossed_key_sql, with_crossed_keys
from cardlens.sources.tables import KEY, SPLIT, transactions

IDENTITY_MAP_COLUMNS = [c for c in MAP_CODE_COLUMNS if c.startswith("id_") or c == "DeviceType"]
TRANSACTION_MAP_COLUMNS = [c for c in MAP_CODE_COLUMNS if c not in IDENTITY_MAP_COLUMNS]


def crossed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crossed card/address keys and the inferred card-holder key ``uid`` of each transaction."""
    rows = with_crossed_keys(transactions(spark, base_dir, list(KEY_SOURCE_COLUMNS)))
    return rows.select(KEY, SPLIT, "card1_addr1", "card1_addr1_P_emaildomain", "uid")


CROSSED_KEYS_SQL = f"""
WITH tx AS ({both_periods_sql("card1, addr1, P_emaildomain, TransactionDT, D1")})
SELECT TransactionID, split, {crossed_key_sql()} FROM tx
"""


def time_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clock, cycle, calendar-month, epoch and card-age features from the time offset."""
    rows = transactions(spark, base_dir, ["TransactionDT", "D1", "D15"])
    t = F.col("TransactionDT")
    return rows.select(
        KEY,
        SPLIT,
        S.hour_of_day(t).alias("hour"),
        S.day_of_week(t).alias("day_of_week"),
        S.month_index(t).alias("DT_M"),
        S.unix_seconds(t).alias("unix_ts"),
        S.day_index(t).alias("day"),
        S.anchor_day(S.day_index(t), F.col("D1")).alias("D1n"),
        S.differs("D1", "D15", 3).alias("outsider15"),
    )


TIME_FEATURES_SQL = f"""
WITH tx AS ({both_periods_sql("TransactionDT, D1, D15")})
SELECT TransactionID, split,
       CAST(floor(TransactionDT / 3600) AS BIGINT) % 24 AS hour,
       CAST(((CAST(floor(TransactionDT / 86400 - 1) AS BIGINT) % 7) + 7) % 7 AS INTEGER) AS day_of_week,
       CAST((year(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT)) - 2017) * 12
            + month(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT)) AS INTEGER) AS DT_M,
       CAST(TransactionDT + 1512000000 AS INTEGER) AS unix_ts,
       CAST(floor(TransactionDT / 86400) AS BIGINT) AS day,
       floor(TransactionDT / 86400) - D1 AS D1n,
       CAST(coalesce(abs(D1 - D15) > 3, false) AS TINYINT) AS outsider15
FROM tx
"""


def amount_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log amount, cents, thousandths and printed decimal places of the amount."""
    rows = transactions(spark, base_dir, ["TransactionAmt"])
    x = F.col("TransactionAmt")
    return rows.select(
        KEY,
        SPLIT,
        S.log_amount(x).alias("TransactionAmt_log"),
        S.cents(x).alias("cents"),
        S.thousandths(x).alias("TransactionAmt_decimal"),
        S.decimal_places(x).alias("TransactionAmt_precision"),
    )


AMOUNT_FEATURES_SQL = f"""
WITH tx AS ({both_periods_sql("TransactionAmt")})
SELECT TransactionID, split,
       CASE WHEN TransactionAmt > 0 THEN ln(TransactionAmt) END AS TransactionAmt_log,
       CAST(TransactionAmt - floor(TransactionAmt) AS FLOAT) AS cents,
       CAST(floor((TransactionAmt - floor(TransactionAmt)) * 1000) AS INTEGER) AS TransactionAmt_decimal,
       CAST(greatest(length(split_part(CAST(TransactionAmt AS VARCHAR), '.', 2)), 1) AS INTEGER)
         AS TransactionAmt_precision
FROM tx
"""


def map_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small categorical vocabularies recoded to the fixed integer codes."""
    rows = transactions(spark, base_dir, TRANSACTION_MAP_COLUMNS, IDENTITY_MAP_COLUMNS)
    return rows.select(KEY, SPLIT, *[map_encode(c, MAP_CODE_COLUMNS[c]).alias(c) for c in MAP_CODE_COLUMNS])


def _map_codes_sql() -> str:
    cases = []
    for col, codes in MAP_CODE_COLUMNS.items():
        whens = " ".join(f"WHEN {col} = '{v}' THEN {c}" for v, c in codes.items())
        cases.append(f"CAST(CASE {whens} END AS INTEGER) AS {col}")
    tx_cols = ", ".join(TRANSACTION_MAP_COLUMNS)
    id_cols = ", ".join(f"i.{c}" for c in IDENTITY_MAP_COLUMNS)
    return f"""
WITH tx AS ({both_periods_sql(tx_cols, id_cols)})
SELECT TransactionID, split, {", ".join(cases)} FROM tx
"""


MAP_CODES_SQL = _map_codes_sql()


def regex_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of the M4 match code and the signed match status of id_34."""
    rows = transactions(spark, base_dir, ["M4"], ["id_34"])
    return rows.select(
        KEY,
        SPLIT,
        S.regex_number("M4", S.MATCH_CODE_PATTERN).alias("M4_code"),
        S.regex_number("id_34", S.MATCH_STATUS_PATTERN).alias("id_34_code"),
    )


REGEX_CODES_SQL = f"""
WITH tx AS ({both_periods_sql("M4", "i.id_34")})
SELECT TransactionID, split,
       CASE WHEN regexp_matches(M4, '^M[0-9]+') THEN TRY_CAST(regexp_extract(M4, '^M([0-9]+)', 1) AS INTEGER) END
         AS M4_code,
       CASE WHEN regexp_matches(id_34, '^.*:[-+]?[0-9]+', 's')
            THEN TRY_CAST(regexp_extract(id_34, '^.*:([-+]?[0-9]+)', 1, 's') AS INTEGER) END AS id_34_code
FROM tx
"""


def _device_columns(rows: DataFrame) -> DataFrame:
    name, version = S.device_parts("DeviceInfo")
    return rows.withColumns({"device_name": name, "device_version": version}).withColumn(
        "device_brand", S.device_brand("device_name")
    )


def device_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device name and version from DeviceInfo, and the brand by the ordered substring rules."""
    rows = _device_columns(transactions(spark, base_dir, [], ["DeviceInfo"]))
    return rows.select(KEY, SPLIT, "device_name", "device_version", "device_brand")


def _brand_case_sql(name: str) -> str:
    from cardlens.functions.vocab import BRAND_RULES

    whens = " ".join(f"WHEN contains({name}, '{needle}') THEN '{brand}'" for needle, brand in BRAND_RULES)
    return f"CASE {whens} ELSE {name} END"


DEVICE_PARTS_SQL = f"""
WITH tx AS ({both_periods_sql("card1", "i.DeviceInfo")}),
p AS (SELECT TransactionID, split, str_split(replace(DeviceInfo, ':', '/'), '/') AS parts FROM tx),
n AS (SELECT TransactionID, split, parts[1] AS device_name,
             CASE WHEN len(parts) >= 2 THEN parts[2] END AS device_version FROM p)
SELECT TransactionID, split, device_name, device_version, {_brand_case_sql("device_name")} AS device_brand FROM n
"""


def device_brand_rare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device brands held by fewer than 200 transactions of a period become ``Others``."""
    rows = _device_columns(transactions(spark, base_dir, [], ["DeviceInfo"]))
    rows = rows.select(KEY, SPLIT, "device_brand")
    out = collapse_rare(rows, "device_brand", by=[SPLIT], min_count=200, out="device_name")
    return out.select(KEY, SPLIT, "device_name")


DEVICE_BRAND_RARE_SQL = f"""
WITH d AS ({DEVICE_PARTS_SQL}),
c AS (SELECT *, count(*) OVER (PARTITION BY split, device_brand) AS n FROM d)
SELECT TransactionID, split,
       CASE WHEN device_brand IS NULL THEN NULL WHEN n < 200 THEN 'Others' ELSE device_brand END AS device_name
FROM c
"""


def browser_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """OS name/version, browser type/version/platform and screen size of identity rows."""
    rows = transactions(spark, base_dir, [], ["id_30", "id_31", "id_33"])
    os_name, os_version = S.os_parts("id_30")
    kind, version, platform = S.browser_parts("id_31")
    width, height = S.screen_size("id_33")
    return rows.select(
        KEY,
        SPLIT,
        os_name.alias("OS_id_30"),
        os_version.alias("version_id_30"),
        kind.alias("browser_type"),
        version.alias("browser_ver"),
        platform.alias("browser_for"),
        width.alias("screen_width"),
        height.alias("screen_height"),
    )


BROWSER_PARTS_SQL = f"""
WITH tx AS ({both_periods_sql("card1", "i.id_30, i.id_31, i.id_33")}),
p AS (
  SELECT TransactionID, split, str_split(id_30, ' ') AS os,
         CASE WHEN id_31 IS NULL THEN NULL WHEN position(' for ' IN id_31) > 0
              THEN substr(id_31, 1, position(' for ' IN id_31) - 1) ELSE id_31 END AS left_part,
         CASE WHEN position(' for ' IN id_31) > 0 THEN substr(id_31, position(' for ' IN id_31) + 5) END
           AS browser_for,
         str_split(id_33, 'x') AS scr
  FROM tx)
SELECT TransactionID, split, os[1] AS OS_id_30, CASE WHEN len(os) >= 2 THEN os[2] END AS version_id_30,
       CASE WHEN regexp_matches(left_part, '^(.+?) ([0-9.]+)') THEN regexp_extract(left_part, '^(.+?) ([0-9.]+)', 1)
            ELSE left_part END AS browser_type,
       CASE WHEN regexp_matches(left_part, '^(.+?) ([0-9.]+)') THEN regexp_extract(left_part, '^(.+?) ([0-9.]+)', 2)
            END AS browser_ver,
       browser_for,
       TRY_CAST(scr[1] AS FLOAT) AS screen_width,
       CASE WHEN len(scr) >= 2 THEN TRY_CAST(scr[2] AS FLOAT) END AS screen_height
FROM p
"""
