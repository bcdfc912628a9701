"""Domain keys shared by the jobs: crossed card/address keys and the inferred card holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.scalars import anchor_day, day_index, interact, num_text

# Columns needed to derive the crossed keys.
KEY_SOURCE_COLUMNS = ("card1", "addr1", "P_emaildomain", "TransactionDT", "D1")


def holder_anchor(df: DataFrame):
    """``D1n``: the day the card holder's card began (``day - D1``)."""
    return anchor_day(day_index("TransactionDT"), F.col("D1"))


def with_crossed_keys(df: DataFrame) -> DataFrame:
    """Add ``card1_addr1``, ``card1_addr1_P_emaildomain`` and the holder key ``uid``.

    Parts are joined with ``_``; whole numbers print without a decimal point
    and a missing part reads ``nan``, so the keys are never NULL.  Raw (not
    shifted) values are used.
    """
    card1 = num_text("card1", numeric=False)
    addr1 = num_text("addr1")
    return df.withColumns(
        {
            "card1_addr1": interact(card1, addr1),
            "card1_addr1_P_emaildomain": interact(card1, addr1, F.col("P_emaildomain")),
            "uid": interact(card1, addr1, num_text(holder_anchor(df))),
        }
    )


def crossed_key_sql(alias: str = "") -> str:
    """DuckDB text of the three crossed keys over columns of ``alias``."""
    p = f"{alias}." if alias else ""

    def txt(expr: str) -> str:
        return (
            f"CASE WHEN {expr} IS NULL THEN 'nan' WHEN {expr} = floor({expr}) "
            f"THEN CAST(CAST({expr} AS BIGINT) AS VARCHAR) ELSE CAST({expr} AS VARCHAR) END"
        )

    card1 = f"CAST({p}card1 AS VARCHAR)"
    addr1 = txt(f"{p}addr1")
    mail = f"coalesce({p}P_emaildomain, 'nan')"
    d1n = txt(f"(floor({p}TransactionDT / 86400) - {p}D1)")
    return (
        f"{card1} || '_' || {addr1} AS card1_addr1, "
        f"{card1} || '_' || {addr1} || '_' || {mail} AS card1_addr1_P_emaildomain, "
        f"{card1} || '_' || {addr1} || '_' || {d1n} AS uid"
    )


def both_periods_sql(columns: str, identity_columns: str | None = None, test_columns: str | None = None) -> str:
    """DuckDB text of the distinct transactions of both periods (``split`` 0 and 1).

    ``test_columns`` replaces ``columns`` for the scoring period (which has no label).
    """
    test_columns = columns if test_columns is None else test_columns
    if identity_columns is None:
        return (
            f"SELECT DISTINCT TransactionID, 0 AS split, {columns} FROM train_transaction "
            f"UNION ALL SELECT DISTINCT TransactionID, 1 AS split, {test_columns} FROM test_transaction"
        )
    return (
        f"SELECT t.*, {identity_columns} FROM (SELECT DISTINCT TransactionID, 0 AS split, {columns} "
        f"FROM train_transaction) t LEFT JOIN (SELECT DISTINCT * FROM train_identity) i USING (TransactionID) "
        f"UNION ALL SELECT t.*, {identity_columns} FROM (SELECT DISTINCT TransactionID, 1 AS split, {test_columns} "
        f"FROM test_transaction) t LEFT JOIN (SELECT DISTINCT * FROM test_identity) i USING (TransactionID)"
    )
