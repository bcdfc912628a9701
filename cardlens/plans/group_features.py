"""Per-group statistics given back to each transaction (card, card-address, holder).

Every job reads the distinct transactions of both periods.  Statistics are
one aggregate per key joined back on the key (see ``operators.groups``);
keys with a third of all rows are handled by partial aggregation and
adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.scalars import cents, month_index
from cardlens.operators.encoders import with_first_seen_codes
from cardlens.operators.groups import aggregate, group_stats, share_within, standardize
from cardlens.operators.running import count_earlier_higher, sums_before
from cardlens.plans.common import KEY_SOURCE_COLUMNS, both_periods_sql, crossed_key_sql, with_crossed_keys
from cardlens.session import cut_lineage
from cardlens.sources.tables import AMOUNT, KEY, SPLIT, TIME, transactions

FILL = -1.0


# ----------------------------------------------------------------- holder spend profile
def uid_spend_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each transaction, how its inferred card holder usually spends.

    Holder key ``uid`` (card, address and card start day), the holder's number
    of transactions over both periods, and the mean and sample standard
    deviation of its amounts (NULL for a one-row holder).
    """
    rows = with_crossed_keys(transactions(spark, base_dir, [*KEY_SOURCE_COLUMNS, "TransactionAmt"]))
    rows = rows.select(KEY, SPLIT, "uid", "TransactionAmt")
    out = group_stats(
        rows,
        "uid",
        {
            "uid_count": F.count(F.lit(1)),
            "amount_mean": F.avg("TransactionAmt"),
            "amount_std": F.stddev_samp("TransactionAmt"),
        },
    )
    return out.select(KEY, SPLIT, "uid", "uid_count", "amount_mean", "amount_std")


UID_SPEND_PROFILE_SQL = f"""
WITH tx AS ({both_periods_sql("card1, addr1, P_emaildomain, TransactionDT, D1, TransactionAmt")}),
keyed AS (SELECT TransactionID, split, TransactionAmt, {crossed_key_sql()} FROM tx)
SELECT TransactionID, split, uid,
       count(*) OVER w AS uid_count,
       avg(TransactionAmt) OVER w AS amount_mean,
       stddev_samp(TransactionAmt) OVER w AS amount_std
FROM keyed WINDOW w AS (PARTITION BY uid)
"""


# ----------------------------------------------------------------- card group statistics
CARD_KEYS = ("card1", "card1_addr1", "card1_addr1_P_emaildomain")
CARD_VALUES = ("TransactionAmt", "D9", "D11")
CARD_STAT_COLUMNS = [f"{v}_{k}_mean" for k in CARD_KEYS for v in CARD_VALUES] + [
    f"{v}_{k}_std" for k in CARD_KEYS for v in CARD_VALUES
]


def _card_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = with_crossed_keys(transactions(spark, base_dir, [*KEY_SOURCE_COLUMNS, *CARD_VALUES]))
    return rows.select(KEY, SPLIT, *CARD_KEYS, *dict.fromkeys(CARD_VALUES))


def card_stats(rows: DataFrame, fill: float | None, std_if_single: float | None) -> DataFrame:
    """Mean and spread of amount, D9 and D11 per card, card-address and card-address-mail key.

    ``fill`` replaces missing values first so they enter the statistics (the
    entity recipe's behaviour); ``None`` skips them instead.  A one-row group
    has no sample spread: it stays NULL, or becomes ``std_if_single``.
    """
    if fill is not None:
        rows = rows.withColumns({v: F.coalesce(F.col(v), F.lit(fill)) for v in CARD_VALUES})
    base = rows
    for key in CARD_KEYS:
        aggs = {}
        for v in CARD_VALUES:
            aggs[f"{v}_{key}_mean"] = F.avg(v)
        for v in CARD_VALUES:
            std = F.stddev_samp(v)
            if std_if_single is not None:
                std = F.coalesce(std, F.lit(std_if_single))
            aggs[f"{v}_{key}_std"] = std
        rows = group_stats(rows, key, aggs, source=base)
    return rows


def card_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card-level mean and spread of amount, D9 and D11 with missing values counted as -1."""
    out = card_stats(_card_rows(spark, base_dir), fill=FILL, std_if_single=None)
    return out.select(KEY, SPLIT, *CARD_STAT_COLUMNS)


def card_stats_skip_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card-level mean and spread skipping missing values; spread 0 below two values."""
    out = card_stats(_card_rows(spark, base_dir), fill=None, std_if_single=0.0)
    return out.select(KEY, SPLIT, *CARD_STAT_COLUMNS)


def _card_stats_sql(fill: bool) -> str:
    vals = {v: (f"coalesce({v}, -1)" if fill else v) for v in CARD_VALUES}
    exprs = []
    for k in CARD_KEYS:
        for v in CARD_VALUES:
            exprs.append(f"avg({vals[v]}) OVER (PARTITION BY {k}) AS {v}_{k}_mean")
    for k in CARD_KEYS:
        for v in CARD_VALUES:
            std = f"stddev_samp({vals[v]}) OVER (PARTITION BY {k})"
            if not fill:
                std = f"coalesce({std}, 0)"
            exprs.append(f"{std} AS {v}_{k}_std")
    return f"""
WITH tx AS ({both_periods_sql("card1, addr1, P_emaildomain, TransactionDT, D1, TransactionAmt, D9, D11")}),
keyed AS (SELECT *, {crossed_key_sql()} FROM tx)
SELECT TransactionID, split, {", ".join(exprs)} FROM keyed
"""


CARD_GROUP_STATS_SQL = _card_stats_sql(fill=True)
CARD_STATS_SKIP_NULL_SQL = _card_stats_sql(fill=False)


# ----------------------------------------------------------------- card standardisation and shares
def card_amount_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount standardised within its card1 group over both periods."""
    rows = transactions(spark, base_dir, ["card1", "TransactionAmt"])
    stats = group_stats(rows, "card1", {"_m": F.avg("TransactionAmt"), "_s": F.stddev_samp("TransactionAmt")})
    z = standardize(F.col("TransactionAmt"), F.col("_m"), F.col("_s"))
    return stats.select(KEY, SPLIT, "card1", z.alias("TransactionAmt_standardize_by_card1"))


CARD_AMOUNT_ZSCORE_SQL = f"""
WITH tx AS ({both_periods_sql("card1, TransactionAmt")}),
s AS (SELECT *, avg(TransactionAmt) OVER (PARTITION BY card1) AS m,
             stddev_samp(TransactionAmt) OVER (PARTITION BY card1) AS sd FROM tx)
SELECT TransactionID, split, card1,
       CASE WHEN sd IS NULL THEN NULL WHEN sd < 0.001 THEN 0.0 ELSE (TransactionAmt - m) / sd END
         AS TransactionAmt_standardize_by_card1
FROM s
"""


def product_share_by_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the card's transactions (both periods) having this transaction's product code."""
    rows = transactions(spark, base_dir, ["card1", "ProductCD"])
    out = share_within(rows, "ProductCD", "card1", "ProductCD_freq_by_card1")
    return out.select(KEY, SPLIT, "card1", "ProductCD", "ProductCD_freq_by_card1")


PRODUCT_SHARE_BY_CARD_SQL = f"""
WITH tx AS ({both_periods_sql("card1, ProductCD")})
SELECT TransactionID, split, card1, ProductCD,
       CASE WHEN ProductCD IS NULL THEN NULL
            ELSE (count(*) OVER (PARTITION BY card1, ProductCD))::DOUBLE / count(*) OVER (PARTITION BY card1) END
         AS ProductCD_freq_by_card1
FROM tx
"""


# ----------------------------------------------------------------- holder entity profile
UID_MEAN_VALUES = (
    "TransactionAmt", "D4", "D9", "D10", "D15",
    "C1", "C2", "C4", "C5", "C6", "C7", "C8", "C9", "C10", "C11", "C12", "C13", "C14",
    "M1", "M2", "M3", "M4", "M5", "M6", "M7", "M8", "M9",
)
UID_STD_VALUES = ("TransactionAmt", "D4", "D9", "D10", "D15", "C14")
UID_DISTINCT_VALUES = (
    "P_emaildomain", "dist1", "DT_M", "id_02", "cents", "C13", "V314", "V127", "V136", "V309", "V307", "V320",
)
M_COLUMNS = tuple(f"M{i}" for i in range(1, 10))
UID_ENTITY_COLUMNS = (
    ["uid", "uid_FE"]
    + [f"{v}_uid_mean" for v in UID_MEAN_VALUES]
    + [f"{v}_uid_std" for v in UID_STD_VALUES]
    + [f"uid_{v}_ct" for v in UID_DISTINCT_VALUES]
)


def _entity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with the holder key, raw value columns and the M flags as first-seen codes."""
    distinct_sources = ("dist1", "C13", "V314", "V127", "V136", "V309", "V307", "V320")
    tx_cols = list(dict.fromkeys([*KEY_SOURCE_COLUMNS, *UID_MEAN_VALUES, *distinct_sources]))
    rows = with_crossed_keys(transactions(spark, base_dir, tx_cols, ["id_02"]))
    rows = rows.withColumns({"DT_M": month_index("TransactionDT"), "cents": cents("TransactionAmt")})
    return with_first_seen_codes(rows, M_COLUMNS, order_by=[SPLIT, KEY])


def entity_aggregates() -> dict:
    """Aggregates of the holder profile but its distinct counts: count, filled means and spreads."""
    filled = {v: F.coalesce(F.col(v).cast("double"), F.lit(FILL)) for v in UID_MEAN_VALUES}
    aggs = {"uid_FE": F.count(F.lit(1))}
    for v in UID_MEAN_VALUES:
        aggs[f"{v}_uid_mean"] = F.avg(filled[v])
    for v in UID_STD_VALUES:
        aggs[f"{v}_uid_std"] = F.coalesce(F.stddev_samp(filled[v]), F.lit(FILL))
    return aggs


def uid_entity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per inferred card holder: row count, 27 means, 6 spreads and 12 distinct counts."""
    rows = _entity_rows(spark, base_dir)
    distinct = {f"uid_{v}_ct": v for v in UID_DISTINCT_VALUES}
    return aggregate(rows, ["uid"], entity_aggregates(), distinct).select(*UID_ENTITY_COLUMNS)


# Binary logarithm of a full sketch's registers.
SKETCH_SIZE = 12


def sketchable(rows: DataFrame, column: str) -> Column:
    """The column as a type that sketches take; equal numbers stay equal."""
    if rows.schema[column].dataType.simpleString() not in ("double", "float"):
        return F.col(column)
    # Zero has two signs.
    return F.when(F.col(column) == 0, F.lit("0")).otherwise(F.col(column).cast("string"))


def approx_uid_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holder row count and the twelve distinct counts from bounded-memory sketches.

    A HyperLogLog sketch per holder and column (relative standard deviation 2%) grows
    with the values it has seen up to a fixed size, so a holder with a third of all rows
    takes little memory and the many small ones take next to none.  Counts are capped at the
    holder's row count, and an all-NULL column gives exactly 0.
    """
    rows = _entity_rows(spark, base_dir)
    aggs = {"uid_FE": F.count(F.lit(1))}
    for v in UID_DISTINCT_VALUES:
        aggs[f"uid_{v}_ct"] = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(rows, v), F.lit(SKETCH_SIZE))), F.lit(0))
    stats = rows.groupBy("uid").agg(*[e.alias(n) for n, e in aggs.items()])
    capped = [F.least(F.col(f"uid_{v}_ct"), F.col("uid_FE")).alias(f"uid_{v}_ct") for v in UID_DISTINCT_VALUES]
    return stats.select("uid", "uid_FE", *capped)


def _entity_sql() -> str:
    m_codes = ", ".join(
        f"CASE WHEN {m} IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY {m} IS NULL "
        f"ORDER BY first_{m}) - 1 END AS {m}_code"
        for m in M_COLUMNS
    )
    m_firsts = ", ".join(f"min(ord) OVER (PARTITION BY {m}) AS first_{m}" for m in M_COLUMNS)
    means = ", ".join(
        f"avg(coalesce({v + '_code' if v in M_COLUMNS else v}, -1)) AS {v}_uid_mean" for v in UID_MEAN_VALUES
    )
    stds = ", ".join(f"coalesce(stddev_samp(coalesce({v}, -1)), -1) AS {v}_uid_std" for v in UID_STD_VALUES)
    cts = ", ".join(f"count(DISTINCT {v}) AS uid_{v}_ct" for v in UID_DISTINCT_VALUES)
    tx_cols = (
        "card1, addr1, P_emaildomain, TransactionDT, D1, TransactionAmt, D4, D9, D10, D15, "
        + ", ".join(f"C{i}" for i in range(1, 15))
        + ", dist1, V314, V127, V136, V309, V307, V320, "
        + ", ".join(M_COLUMNS)
    )
    return f"""
WITH tx AS ({both_periods_sql(tx_cols, "i.id_02")}),
keyed AS (
  SELECT *, {crossed_key_sql()},
         (year(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT)) - 2017) * 12
           + month(TIMESTAMP '2017-11-30 00:00:00' + to_seconds(TransactionDT)) AS DT_M,
         CAST(TransactionAmt - floor(TransactionAmt) AS FLOAT) AS cents,
         split * 1000000000000 + TransactionID AS ord
  FROM tx),
firsts AS (SELECT *, {m_firsts} FROM keyed),
coded AS (SELECT *, {m_codes} FROM firsts)
SELECT uid, count(*) AS uid_FE, {means}, {stds}, {cts}
FROM coded GROUP BY uid
"""


UID_ENTITY_STATS_SQL = _entity_sql()


# ----------------------------------------------------------------- holder history
def holder_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each transaction's inferred card holder had done before it.

    ``n_before`` earlier transactions of either period, ``seconds_since`` the last of
    them, their mean amount, and this amount's rank among them (1 plus those that were
    higher).  Transactions of the same second don't count as earlier.  Without earlier
    ones the rank is 1 and time and mean are NULL.  Later transactions change nothing.
    """
    rows = with_crossed_keys(transactions(spark, base_dir, [*KEY_SOURCE_COLUMNS, AMOUNT]))
    rows = cut_lineage(rows.select(KEY, SPLIT, "uid", TIME, AMOUNT))
    seconds = rows.groupBy("uid", TIME).agg(
        F.count("*").alias("n"), F.count(AMOUNT).alias("n_amounts"), F.sum(AMOUNT).alias("amount"), F.lit(1).cast("bigint").alias("one")
    )
    sums = {"n_before": "n", "amounts_before": "n_amounts", "amount_before": "amount", "moment": "one"}
    history = sums_before(seconds, ["uid"], [TIME], sums, {"last": TIME}).select("uid", TIME, *sums, "last")
    known = cut_lineage(rows.join(history, ["uid", TIME]))
    higher = count_earlier_higher(known, KEY, "uid", "moment", AMOUNT, "higher")
    return known.join(higher, KEY, "left").select(
        KEY,
        SPLIT,
        "uid",
        "n_before",
        (F.col(TIME) - F.col("last")).alias("seconds_since"),
        F.try_divide("amount_before", "amounts_before").alias("amount_mean_before"),
        (1 + F.coalesce("higher", F.lit(0))).cast("bigint").alias("amount_rank"),
    )


HOLDER_HISTORY_SQL = f"""
WITH tx AS ({both_periods_sql("card1, addr1, P_emaildomain, TransactionDT, D1, TransactionAmt")}),
t AS (SELECT *, {crossed_key_sql()} FROM tx)
SELECT a.TransactionID, a.split, a.uid, count(b.TransactionID) AS n_before,
       a.TransactionDT - max(b.TransactionDT) AS seconds_since, avg(b.TransactionAmt) AS amount_mean_before,
       1 + count(*) FILTER (b.TransactionAmt > a.TransactionAmt) AS amount_rank
FROM t a LEFT JOIN t b ON a.uid = b.uid AND b.TransactionDT < a.TransactionDT
GROUP BY a.TransactionID, a.split, a.uid, a.TransactionDT, a.TransactionAmt
"""
