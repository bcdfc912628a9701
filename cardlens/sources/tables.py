"""Readers for the transaction, identity and score tables.

Every job starts from the same shape: the *distinct* transactions of the
labelled period (``split`` 0) and of the scoring period (``split`` 1), each
optionally left-joined to its own period's distinct identity row.  Rows that
share a ``TransactionID`` are exact copies, so de-duplicating on the key
column set equals de-duplicating whole rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators.profile import row_hash
from cardlens.session import cut_lineage

KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
SPLIT = "split"

TRAIN_TRANSACTION = "train_transaction"
TEST_TRANSACTION = "test_transaction"
TRAIN_IDENTITY = "train_identity"
TEST_IDENTITY = "test_identity"
MODEL_PREDICTIONS = "model_predictions"
SAMPLE_SUBMISSION = "sample_submission"

# Room in memory for the rows of one part of a table.
PART_BYTES = 64 << 20
# Spark reads so few columns by column and compiles what follows; rows of hundreds are handled field by field.
COLUMNS_AT_ONCE = 80
# The places of so many repeated rows are sent to every task; more are matched by a shuffle.
BROADCAST_REPEATS = 1_000_000

# Labelled period first so that (split, key) is the natural row order.
PERIODS = (
    (0, TRAIN_TRANSACTION, TRAIN_IDENTITY),
    (1, TEST_TRANSACTION, TEST_IDENTITY),
)


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def parts_by_room(df: DataFrame) -> int | None:
    """How many parts a large table needs so that the rows of each fit in ``PART_BYTES``; None for small ones.

    Compressed, hundreds of mostly empty columns look small, and too many of their rows would
    meet in one task.
    """
    parts = df.count() * len(df.columns) * 8 // PART_BYTES
    return parts if parts > 8 else None


def distinct_by_key(df: DataFrame, key: str | Sequence[str] = KEY) -> DataFrame:
    """Drop exact repeats of rows whose copies share ``key``.

    The frame is hash-partitioned on the key once; the distinct then needs no
    second exchange (hash(key) already clusters every full row) and stays a
    hash aggregate even for string columns.  The output keeps the key
    partitioning, so a following join on the key needs no shuffle either.

    Large tables are cut into parts by the room that their rows take in memory.
    """
    keys = [key] if isinstance(key, str) else list(key)
    parts = parts_by_room(df)
    return (df.repartition(parts, *keys) if parts else df.repartition(*keys)).distinct()


def _select_available(df: DataFrame, columns: Iterable[str], like: DataFrame | None) -> list[Column]:
    present = set(df.columns)
    out = []
    for name in columns:
        if name in present:
            out.append(F.col(name))
        elif like is not None and name in like.columns:
            # A column only the labelled period has (the label) is NULL here.
            out.append(F.lit(None).cast(like.schema[name].dataType).alias(name))
        else:
            raise ValueError(f"column {name!r} not found")
    return out


def period_transactions(
    spark: SparkSession,
    base_dir: str,
    split: int,
    columns: Sequence[str] | None = None,
    identity_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Distinct transactions of one period with ``split`` set, optionally with identity."""
    _, tx_name, id_name = PERIODS[split]
    tx = read_table(spark, base_dir, tx_name)
    like = read_table(spark, base_dir, TRAIN_TRANSACTION) if split else None
    wanted = [c for c in dict.fromkeys(columns if columns is not None else tx.columns) if c != KEY]
    tx = distinct_by_key(tx.select(F.col(KEY), *_select_available(tx, wanted, like)))
    if identity_columns is not None:
        ident = read_table(spark, base_dir, id_name)
        id_cols = [c for c in dict.fromkeys(identity_columns) if c != KEY]
        ident = distinct_by_key(ident.select(KEY, *id_cols))
        tx = tx.join(ident, on=KEY, how="left")
    return tx.select(F.col(KEY), F.lit(split).alias(SPLIT), *[c for c in tx.columns if c != KEY])


def transactions(
    spark: SparkSession,
    base_dir: str,
    columns: Sequence[str] | None = None,
    identity_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Both periods stacked (labelled first): ``TransactionID, split, *columns``.

    ``columns`` defaults to every transaction column; ``identity_columns``
    (``[]`` for none, ``None`` for no join) adds the identity row of the same
    period through a left join, so transactions without one get NULLs and
    identity rows without a transaction are dropped.  Test rows carry a NULL
    label.
    """
    if columns is None:
        columns = read_table(spark, base_dir, TRAIN_TRANSACTION).columns
    parts = [period_transactions(spark, base_dir, s, columns, identity_columns) for s, _, _ in PERIODS]
    return parts[0].unionByName(parts[1])


def identity_columns(spark: SparkSession, base_dir: str) -> list[str]:
    return [c for c in read_table(spark, base_dir, TRAIN_IDENTITY).columns if c != KEY]


def merged_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled transactions left-joined to their distinct identity rows."""
    tx = distinct_by_key(read_table(spark, base_dir, TRAIN_TRANSACTION))
    ident = distinct_by_key(read_table(spark, base_dir, TRAIN_IDENTITY))
    return tx.join(ident, on=KEY, how="left")


def _placed(table: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of a stored table with the place of each row: its file and its number there."""
    return table.select(*columns, F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def repeated_places(table: DataFrame, key: str = KEY) -> DataFrame:
    """Places of the rows of a stored table that repeat an earlier one, found without reading whole rows.

    Rows that share a key are copies.  Only those without a key are compared in full.
    """
    keyed = _placed(table.where(F.col(key).isNotNull()), key, F.lit(None).cast("bigint").alias("_content"))
    others = _placed(table.where(F.col(key).isNull()), key, row_hash(table).alias("_content"))
    copies = Window.partitionBy(key, "_content").orderBy("_file", "_row")
    return keyed.unionAll(others).withColumn("_copy", F.row_number().over(copies)).where("_copy > 1").select("_file", "_row")


def labelled_by_columns(spark: SparkSession, base_dir: str, keep: Sequence[str] = ()) -> list[DataFrame]:
    """The columns of :func:`merged_labelled`, dealt over frames of few columns with one row per merged row.

    For work on each column by itself: whole rows of hundreds of columns are neither shuffled
    nor sorted.  The transaction columns ``keep`` stand in every frame.
    """
    table = read_table(spark, base_dir, TRAIN_TRANSACTION)
    repeats = cut_lineage(repeated_places(table))
    if repeats.count() <= BROADCAST_REPEATS:
        repeats = F.broadcast(repeats)

    def distinct(columns: Sequence[str]) -> DataFrame:
        return _placed(table, *columns).join(repeats, ["_file", "_row"], "left_anti").select(*columns)

    columns = [c for c in table.columns if c not in keep]
    frames = [distinct([*keep, *columns[i : i + COLUMNS_AT_ONCE]]) for i in range(0, len(columns), COLUMNS_AT_ONCE)]
    ident = distinct_by_key(read_table(spark, base_dir, TRAIN_IDENTITY))
    return [*frames, distinct([KEY, *keep]).join(ident, on=KEY, how="left").drop(KEY)]
