"""Prediction blending: rank score files, align them, correlate, prune and weight.

A prediction set is the long table ``(file_name, TransactionID, isFraud)``;
the validation score of each file is written in its name
(``<run>_0.9512.csv`` scores 0.9512).  Row-sized work (alignment, pairwise
moments, blended projections) runs on Spark; only k x k model matrices, with
k the number of score files, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE = "file_name"
KEY = "TransactionID"
SCORE = "isFraud"

SCORE_PATTERN = r"_0\.([0-9]+)\.csv$"
MODEL_PATTERN = r"^(.*)_0\.[0-9]+\.csv$"


def file_score(name: Column | str) -> Column:
    """Validation score ``0.<digits>`` from a ``..._0.<digits>.csv`` file name, else NULL."""
    name = F.col(name) if isinstance(name, str) else name
    digits = F.regexp_extract(name, SCORE_PATTERN, 1)
    return F.when(name.rlike(SCORE_PATTERN), F.concat(F.lit("0."), digits).cast("double"))


def model_name(name: Column | str) -> Column:
    """File name without its ``_0.<digits>.csv`` ending, else NULL."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.rlike(SCORE_PATTERN), F.regexp_extract(name, MODEL_PATTERN, 1))


def rank_models(preds: DataFrame) -> DataFrame:
    """``(position, file_name, score)``: files by score descending, ties by name.

    A file name without a score ending is an error.  The table has one row
    per score file, so the ordering window runs over a handful of rows.
    """
    files = preds.select(FILE).distinct()
    scored = files.withColumn(
        "score",
        F.when(file_score(FILE).isNull(), F.raise_error(F.concat(F.lit("no score in file name: "), F.col(FILE))))
        .otherwise(file_score(FILE)),
    )
    order = Window.orderBy(F.col("score").desc(), F.col(FILE).asc())
    return scored.select((F.row_number().over(order) - 1).cast("int").alias("position"), FILE, "score")


def ranked_files(preds: DataFrame) -> list[tuple[int, str, float]]:
    """The ranking on the driver: one small tuple per score file."""
    return [(r["position"], r[FILE], r["score"]) for r in rank_models(preds).orderBy("position").collect()]


def score_matrix(preds: DataFrame, files: Sequence[str], prefix: str = "m") -> DataFrame:
    """One row per transaction, column ``m<i>`` = score of ``files[i]`` (NULL when absent).

    A single pivot shuffle on the key, not one join per file.
    """
    index = {name: i for i, name in enumerate(files)}
    pos = F.create_map(*[x for name, i in index.items() for x in (F.lit(name), F.lit(i))])
    tagged = preds.where(F.col(FILE).isin(list(files))).select(KEY, F.try_element_at(pos, F.col(FILE)).alias("_pos"), SCORE)
    wide = tagged.groupBy(KEY).pivot("_pos", list(range(len(files)))).agg(F.first(SCORE))
    return wide.select(KEY, *[F.col(str(i)).cast("double").alias(f"{prefix}{i}") for i in range(len(files))])


_MOMENT_SCHEMA = (
    "a int, b int, n long, sx double, sy double, sxx double, syy double, sxy double, "
    "lowx double, highx double, lowy double, highy double"
)


def pairwise_moments(matrix: DataFrame, columns: Sequence[str], complete_rows: bool = False) -> DataFrame:
    """Pairwise-complete sums and ranges for every ordered pair of columns.

    Values are taken relative to their column's mean, which keeps the sums exact
    enough for covariances.

    Each task reduces its rows to k x k matrices with NumPy (``n = M'M``,
    ``sx = X'M`` ... over the present-value mask ``M``), so no per-row pairs
    are ever produced; the per-task matrices are then summed by Spark.  With
    ``complete_rows`` only rows where every column is present count.
    """
    cols = list(columns)
    k = len(cols)
    means = np.array([m or 0.0 for m in matrix.agg(*[F.avg(c) for c in cols]).first()])

    def reduce_partition(batches):
        n = np.zeros((k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float, na_value=np.nan) - means
            if complete_rows:
                x = x[~np.isnan(x).any(axis=1)]
            m = (~np.isnan(x)).astype(float)
            x0 = np.nan_to_num(x, nan=0.0)
            n += m.T @ m
            sx += x0.T @ m
            sxx += (x0 * x0).T @ m
            sxy += x0.T @ x0
            # Columns that are present in the same rows share their ranges.
            present, same = np.unique(~np.isnan(x), axis=1, return_inverse=True)
            for i, rows in enumerate(present.T):
                shared, b = x[rows], np.flatnonzero(same == i)
                low[:, b] = np.fmin(low[:, b], np.fmin.reduce(shared, axis=0, initial=np.inf)[:, None])
                high[:, b] = np.fmax(high[:, b], np.fmax.reduce(shared, axis=0, initial=-np.inf)[:, None])
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame(
            {
                "a": a.ravel().astype("int32"),
                "b": b.ravel().astype("int32"),
                "n": n.ravel().astype("int64"),
                "sx": sx.ravel(),
                "sy": sx.T.ravel(),
                "sxx": sxx.ravel(),
                "syy": sxx.T.ravel(),
                "sxy": sxy.ravel(),
                "lowx": low.ravel(),
                "highx": high.ravel(),
                "lowy": low.T.ravel(),
                "highy": high.T.ravel(),
            }
        )

    partial = matrix.select(*cols).mapInPandas(reduce_partition, _MOMENT_SCHEMA)
    return partial.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        *[F.min(c).alias(c) for c in ("lowx", "lowy")],
        *[F.max(c).alias(c) for c in ("highx", "highy")],
    )


def covariance_expr() -> Column:
    """Sample covariance from pairwise sums; NULL below two pairs."""
    n, sx, sy, sxy = F.col("n"), F.col("sx"), F.col("sy"), F.col("sxy")
    return F.when(n >= 2, (sxy - sx * sy / n) / (n - 1))


def correlation_expr() -> Column:
    """Pearson correlation from pairwise sums; NULL below two pairs or for a constant side."""
    n, sx, sy, sxx, syy, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy"))
    vx = sxx - sx * sx / n
    vy = syy - sy * sy / n
    cxy = sxy - sx * sy / n
    r = cxy / F.sqrt(vx * vy)
    varied = (F.col("lowx") < F.col("highx")) & (F.col("lowy") < F.col("highy"))
    return F.when((n >= 2) & varied & (vx > 0) & (vy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


# ---------------------------------------------------------------- driver-side choices on k x k matrices
def _matrix(cells: list, k: int, value: str) -> np.ndarray:
    out = np.full((k, k), np.nan)
    for row in cells:
        v = row[value]
        out[row["a"], row["b"]] = np.nan if v is None else v
    return out


def prune_order(r: np.ndarray, keep: int) -> list[int | None]:
    """Greedy pruning on a correlation matrix whose rows are in rank order.

    Repeatedly takes the highest r among pairs of remaining files (NULL never
    chosen; ties by the earlier file's rank, then the other's) and drops the
    later-ranked file.  Returns, per file, the step that dropped it or None.
    """
    k = r.shape[0]
    alive = list(range(k))
    dropped: list[int | None] = [None] * k
    step = 0
    while len(alive) > keep:
        best = None
        for i in alive:
            for j in alive:
                if j <= i or np.isnan(r[i, j]):
                    continue
                # Correlations equal up to summation order count as ties.
                cand = (-round(float(r[i, j]), 12), i, j)
                if best is None or cand < best:
                    best = cand
        if best is None:
            break
        step += 1
        dropped[best[2]] = step
        alive.remove(best[2])
    return dropped


def optimal_weights(cov: np.ndarray, scores: np.ndarray, label_variance: float) -> tuple[np.ndarray, np.ndarray]:
    """``b_i = sqrt(C_ii v) (2 s_i - 1)`` and ``w = C^-1 b``; a singular C is an error."""
    b = np.sqrt(np.diag(cov) * label_variance) * (2 * scores - 1)
    if np.linalg.matrix_rank(cov) < cov.shape[0]:
        raise ValueError("covariance of the kept score files is singular; prune duplicates first")
    return b, np.linalg.solve(cov, b)


# ---------------------------------------------------------------- row-wise blends
def geometric_mean(columns: Sequence[str]) -> Column:
    """exp(mean(ln p)); NULL when any input is missing or not positive."""
    logs = [F.when(F.col(c) > 0, F.log(F.col(c))) for c in columns]
    return F.exp(sum(logs[1:], logs[0]) / len(columns))


def weighted_log_blend(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """exp(sum(w ln p) / sum(w)); NULL when any input is missing or not positive."""
    terms = [F.lit(float(w)) * F.when(F.col(c) > 0, F.log(F.col(c))) for c, w in zip(columns, weights)]
    return F.exp(sum(terms[1:], terms[0]) / float(sum(weights)))


def weighted_mean(columns: Sequence[str], weights: Sequence[float]) -> Column:
    terms = [F.lit(float(w)) * F.col(c) for c, w in zip(columns, weights)]
    return sum(terms[1:], terms[0]) / float(sum(weights))


# A score of 0 has no logarithm and counts as this much.
LEAST_SCORE = 1e-9


def _spread(columns: Sequence[str], weights: Sequence[float], value: Callable[[Column], Column]) -> Column:
    """Weighted mean of ``value`` over the columns present; NULL only if none is."""
    terms = [F.coalesce(F.lit(float(w)) * value(F.col(c)), F.lit(0.0)) for c, w in zip(columns, weights)]
    shares = [F.when(F.col(c).isNotNull(), F.lit(float(w))).otherwise(0.0) for c, w in zip(columns, weights)]
    return F.try_divide(sum(terms[1:], terms[0]), sum(shares[1:], shares[0]))


def available_log_blend(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Like :func:`weighted_log_blend`; a missing score's weight goes to the others, a score of 0 is LEAST_SCORE."""
    return F.exp(_spread(columns, weights, lambda p: F.log(F.greatest(p, F.lit(LEAST_SCORE)))))


def available_mean(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Like :func:`weighted_mean`; a missing score's weight goes to the others."""
    return _spread(columns, weights, lambda p: p)


def min_max_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(s - min) / (max - min)`` with the extremes from one aggregate (NULL if constant)."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn(out, F.try_divide(F.col(col) - F.col("_lo"), F.col("_hi") - F.col("_lo")))
        .drop("_lo", "_hi")
    )
