"""Categorical encoders: dictionary, frequency, first-seen label, target mean,
rare-value collapsing and equal-count bins.

Fitted state is always a DataFrame (value -> code/statistic) joined back to
the rows; fixed dictionaries are literal maps evaluated inside the projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.scalars import num_text
from cardlens.operators.groups import group_count, join_back
from cardlens.operators.ranking import dense_position, running_total
from cardlens.session import store_columns

# A column with at most so many values sends their codes to every task.
BROADCAST_VALUES = 50_000


# ---------------------------------------------------------------- dictionary
def map_encode(col: Column | str, mapping: Mapping[str, int], cast: str = "int") -> Column:
    """Recode by a fixed dictionary; unlisted values and NULL give NULL."""
    col = F.col(col) if isinstance(col, str) else col
    pairs = []
    for value, code in mapping.items():
        pairs += [F.lit(value), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), col).cast(cast)


# ---------------------------------------------------------------- frequency
def frequency_encode(rows: DataFrame, col: str, out: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Rows of ``source`` (default ``rows``) sharing this row's value of ``col``; NULL values give NULL."""
    return group_count(rows, col, out or f"{col}_FE", source=source)


def frequency_encode_normalized(rows: DataFrame, col: str, out: str) -> DataFrame:
    """Share of *all* rows (NULL values included in the denominator) holding this value."""
    counted = group_count(rows, col, "_value_n")
    total = rows.agg(F.count(F.lit(1)).alias("_all_n"))
    # A one-row total: broadcasting it is a cross join with a single row.
    return (
        counted.crossJoin(F.broadcast(total))
        .withColumn(out, F.col("_value_n") / F.col("_all_n"))
        .drop("_value_n", "_all_n")
    )


# ---------------------------------------------------------------- first-seen label codes
def value_text(df: DataFrame, col: str) -> Column:
    """A column as text for value matching: strings as stored, numbers via ``num_text``."""
    dtype = df.schema[col].dataType.simpleString()
    if dtype == "string":
        return F.col(col)
    return num_text(col, numeric=dtype in ("double", "float"))


def _long_text(rows: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` (as text) into ``(*keep, _col, _val)`` rows."""
    keep = list(dict.fromkeys(keep))
    texts = rows.select(*keep, *[value_text(rows, c).alias(c) for c in columns])
    return texts.unpivot(ids=keep, values=list(columns), variableColumnName="_col", valueColumnName="_val")


def _fit_first_seen(long: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # The smallest struct takes a sort of all cells.  The smallest last column takes none and leaves few rows.
    *leading, last = order_by
    smallest = F.when(~F.bool_or(F.col(last).isNull()), F.min(last)).alias(last)
    firsts = (
        long.where(F.col("_val").isNotNull())
        .groupBy("_col", "_val", *leading)
        .agg(smallest)
        .groupBy("_col", "_val")
        .agg(F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first"))
        .select("_col", "_val", *[F.col(f"_first.{c}").alias(f"_first_{i}") for i, c in enumerate(order_by)])
    )
    return dense_position(
        firsts, order_by=[f"_first_{i}" for i in range(len(order_by))], partition_by=["_col"], out="_code"
    ).select("_col", "_val", F.col("_code").cast("int").alias("_code"))


def first_seen_code_table(rows: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Fitted first-appearance codes of many columns: ``(_col, _val, _code)``.

    Values of each column (compared as text, see ``value_text``) are
    numbered 0, 1, 2... in the order of their first row under ``order_by``;
    NULL gets no code.  All columns share one unpivot, one aggregate and one
    distributed ranking pass, so a column with millions of values never sits
    in one task.
    """
    return _fit_first_seen(_long_text(rows, columns, order_by), order_by)


def first_seen_codes(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    ids: Sequence[str],
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per ``ids`` with the first-appearance code of every column, fitted on ``rows``."""
    names = dict(names or {})
    needed = rows.select(*dict.fromkeys([*ids, *order_by, *columns]))
    coded = with_first_seen_codes(needed, columns, order_by, {c: f"_code_of_{c}" for c in columns})
    codes = coded.select(*ids, *[F.col(f"_code_of_{c}").alias(names.get(c, c)) for c in columns])
    return codes.dropDuplicates(list(ids))


def with_first_seen_codes(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str], names: Mapping[str, str] | None = None
) -> DataFrame:
    """``rows`` with each column replaced (or added, via ``names``) by its first-appearance code; NULL stays NULL.

    Every column is looked up by a join of its own.  Most have few values, so their codes are
    broadcast and the rows stay where they are; by a hash of the value, as lookups by numbers
    take little memory.  Made for narrow rows: each join copies them.
    """
    names = dict(names or {})
    table = store_columns(first_seen_code_table(rows, columns, order_by).withColumn("_hash", F.xxhash64("_val")))
    found = table.groupBy("_col").agg(F.count("*").alias("values"), F.count_distinct("_hash").alias("hashes")).collect()
    sizes = {r["_col"]: r["values"] for r in found}
    # All values of the rows are in the table, so a hash that no two of them share stands for its value.
    clear = {r["_col"] for r in found if r["values"] == r["hashes"]}
    coded = rows
    # Columns with many values come last, when the texts of the others are not needed any more.
    for c in sorted(columns, key=lambda c: sizes.get(c, 0)):
        values, text = table.where(F.col("_col") == c), value_text(rows, c)
        few = c in clear and sizes[c] <= BROADCAST_VALUES
        value = "_hash" if few else "_val"
        values = values.select(F.col(value).alias(f"_value_{c}"), F.col("_code").alias(f"_code_{c}"))
        if few:
            # NULL has a hash too, but no code.
            values, text = F.broadcast(values), F.when(text.isNotNull(), F.xxhash64(text))
        coded = coded.join(values, text == F.col(f"_value_{c}"), "left")
    replaced = {names.get(c, c) for c in columns}
    return coded.select(*[c for c in rows.columns if c not in replaced], *[F.col(f"_code_{c}").alias(names.get(c, c)) for c in columns])


def first_seen_encode(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    key: str,
    names: Mapping[str, str] | None = None,
) -> DataFrame:
    """``rows`` with each column replaced (or added, via ``names``) by its first-appearance code."""
    names = dict(names or {})
    codes = first_seen_codes(rows, columns, order_by, [key], names)
    replaced = [c for c in columns if names.get(c, c) in rows.columns]
    return rows.drop(*{names.get(c, c) for c in replaced}).join(codes, on=key, how="inner")


# ---------------------------------------------------------------- stored value tables
def _first_rows(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Every value of the columns, its number of rows and the smallest key among them."""
    long = _long_text(rows, columns, [key]).select(F.col("_col").alias("column_name"), F.col("_val").alias("value"), key)
    return long.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.min(key).alias("_first"), F.count("*").alias("_n"))


def fit_values(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """A value table to store: ``column_name, value, code, share, is_new``.

    Each column's values are numbered from 0 by the smallest ``key`` of a row that holds
    them; ``share`` is their part of all rows, those without a value included.
    """
    firsts = dense_position(_first_rows(rows, columns, key), ["_first"], ["column_name"], out="code")
    share = (F.col("_n") / F.lit(max(rows.count(), 1))).alias("share")
    return firsts.select("column_name", "value", F.col("code").cast("int"), share, F.lit(False).alias("is_new"))


def extend_values(stored: DataFrame, rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """The stored value table and, after its codes, those of values that only ``rows`` hold.

    Stored rows stay as they are, so extending twice by the same rows changes nothing.
    """
    new = _first_rows(rows, columns, key).join(stored, ["column_name", "value"], "left_anti")
    ranked = dense_position(new, ["_first"], ["column_name"], out="_place")
    # One row per column.
    used = F.broadcast(stored.groupBy("column_name").agg((F.max("code") + 1).alias("_used")))
    code = (F.coalesce("_used", F.lit(0)) + F.col("_place")).cast("int").alias("code")
    added = ranked.join(used, "column_name", "left").select(
        "column_name", "value", code, F.lit(None).cast("double").alias("share"), F.lit(True).alias("is_new")
    )
    return stored.unionByName(added)


def encode_values(rows: DataFrame, columns: Sequence[str], key: str, values: DataFrame) -> DataFrame:
    """``key`` with the stored code and share of every column, as ``<column>`` and ``<column>_share``."""
    long = _long_text(rows, columns, [key]).withColumnsRenamed({"_col": "column_name", "_val": "value"})
    coded = long.join(values.select("column_name", "value", "code", "share"), ["column_name", "value"], "left")
    wide = coded.groupBy(key).pivot("column_name", list(columns)).agg(F.first(F.struct("code", "share")))
    found = ((F.col(f"{c}.code").alias(c), F.col(f"{c}.share").alias(f"{c}_share")) for c in columns)
    return wide.select(key, *(column for pair in found for column in pair))


# ---------------------------------------------------------------- target mean
def target_encode(
    rows: DataFrame,
    col: str,
    target: str,
    out: str,
    fit_filter: Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Mean ``target`` per value of ``col`` over the fit rows (own label included).

    No smoothing and no hold-out; values not seen in the fit rows, and NULL,
    give NULL.
    """
    fit = rows if source is None else source
    fit = fit if fit_filter is None else fit.where(fit_filter)
    means = fit.where(F.col(col).isNotNull()).groupBy(col).agg(F.avg(F.col(target).cast("double")).alias(out))
    return join_back(rows, means, col)


# ---------------------------------------------------------------- rare values
def collapse_rare(
    rows: DataFrame, col: str, by: Sequence[str] = (), min_count: int = 200, other: str = "Others", out: str | None = None
) -> DataFrame:
    """Values held by fewer than ``min_count`` rows (within ``by``) become ``other``; NULL stays NULL."""
    out = out or col
    keys = [*by, col]
    counts = rows.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_value_n"))
    joined = rows.join(counts, on=keys, how="left")
    collapsed = F.when(F.col(col).isNull(), F.lit(None).cast("string")).when(
        F.col("_value_n") < min_count, F.lit(other)
    ).otherwise(F.col(col))
    return joined.withColumn(out, collapsed).drop("_value_n")


# ---------------------------------------------------------------- equal-count bins
def _bin_of(value: Column, thresholds: Column) -> Column:
    """Number of (non-NULL) thresholds strictly below ``value``; 0 for NULL."""
    return F.coalesce(F.size(F.filter(thresholds, lambda t: t < value)), F.lit(0)).cast("int")


def quantile_thresholds(rows: DataFrame, col: str, by: Sequence[str] = (), bins: int = 8) -> DataFrame:
    """Exact equal-count thresholds per ``by`` group: ``(*by, thresholds array)``.

    Threshold k (1..bins-1) is the value at 0-based position floor(k*n/bins)
    of the group's values sorted ascending with NULLs last (n counts NULLs);
    a position inside the NULLs gives no threshold.  Works on the value
    histogram with a distributed running count, never on one sorted task.
    """
    by = list(by)
    hist = rows.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    sizes = hist.groupBy(*by).agg(F.sum("_n").alias("_group_n"))
    cum = running_total(hist.where(F.col(col).isNotNull()), [col], "_n", by, out="_cum").withColumn(
        "_before", F.col("_cum") - F.col("_n")
    )
    # (group, k, position): at most groups x (bins - 1) rows.
    targets = sizes.select(
        *by,
        F.explode(F.sequence(F.lit(1), F.lit(bins - 1))).alias("_k"),
        "_group_n",
    ).withColumn("_pos", F.floor(F.col("_k") * F.col("_group_n") / bins))
    hit = cum.join(F.broadcast(targets), on=by, how="inner") if by else cum.crossJoin(F.broadcast(targets))
    hit = hit.where((F.col("_before") <= F.col("_pos")) & (F.col("_pos") < F.col("_cum")))
    return hit.groupBy(*by).agg(F.array_sort(F.collect_list(F.col(col))).alias("_thresholds"))


def approx_quantile_thresholds(
    rows: DataFrame, col: str, by: Sequence[str] = (), bins: int = 8, accuracy: int = 10000
) -> DataFrame:
    """Equal-count thresholds from ``percentile_approx`` sketches (bounded memory).

    The rank of each threshold is off by at most ``m / accuracy`` (m non-NULL
    values) from the exact position.  The requested fractions depend on each
    group's row and value counts, so those counts (one row per group; ``by``
    must have few groups, such as the two periods) are read first; all
    groups are then sketched in a single aggregation pass.
    """
    by = list(by)
    counts = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count(F.col(col)).alias("m")).collect()
    sketches, groups = [], []
    for i, grp in enumerate(counts):
        n, m = grp["n"], grp["m"]
        fracs = [min(1.0, (k * n // bins + 1) / m) for k in range(1, bins) if m and k * n // bins < m]
        member = F.lit(True)
        for b in by:
            member = member & (F.col(b) == F.lit(grp[b]))
        value = F.when(member, F.col(col))
        if fracs:
            sketches.append(F.percentile_approx(value, fracs, accuracy).alias(f"_t{i}"))
        else:
            sketches.append(F.array().cast(f"array<{rows.schema[col].dataType.simpleString()}>").alias(f"_t{i}"))
        groups.append(grp)
    if not groups:
        return rows.sparkSession.createDataFrame([], rows.select(*by).schema.add("_thresholds", "array<double>"))
    one = rows.agg(*sketches)
    per_group = F.array(*[
        F.struct(*[F.lit(g[b]).alias(b) for b in by], F.col(f"_t{i}").alias("_thresholds"))
        for i, g in enumerate(groups)
    ])
    return one.select(F.explode(per_group).alias("_g")).select("_g.*")


def apply_bins(rows: DataFrame, col: str, thresholds: DataFrame, by: Sequence[str], out: str) -> DataFrame:
    """Bin every row by its group's thresholds (a table of one small array per group)."""
    by = list(by)
    joined = rows.join(F.broadcast(thresholds), on=by, how="left") if by else rows.crossJoin(F.broadcast(thresholds))
    return joined.withColumn(
        out, _bin_of(F.col(col), F.coalesce(F.col("_thresholds"), F.array().cast(f"array<{rows.schema[col].dataType.simpleString()}>")))
    ).drop("_thresholds")
