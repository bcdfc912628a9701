"""Jobs over the model score files: ranking, alignment, correlation, pruning and weights."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators import blend as B
from cardlens.sources.tables import (
    KEY,
    LABEL,
    MODEL_PREDICTIONS,
    SAMPLE_SUBMISSION,
    TEST_TRANSACTION,
    TRAIN_TRANSACTION,
    distinct_by_key,
    read_table,
)

log = logging.getLogger(__name__)

FILE = B.FILE
PRUNE_KEEP = 10
DIVERSE_K = 6

_SCORE_SQL = "CAST('0.' || regexp_extract(file_name, '_0\\.([0-9]+)\\.csv$', 1) AS DOUBLE)"
RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, file_name ASC) - 1 AS INTEGER) AS position, file_name, score
FROM (SELECT DISTINCT file_name, {_SCORE_SQL} AS score FROM model_predictions)
"""


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MODEL_PREDICTIONS)


def model_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score files ordered by the validation score written in their names."""
    return B.rank_models(_predictions(spark, base_dir))


MODEL_RANKING_SQL = RANKING_SQL


def prediction_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All score files side by side: one row per transaction, column m<i> for the file at rank i."""
    preds = _predictions(spark, base_dir)
    files = [name for _, name, _ in B.ranked_files(preds)]
    return B.score_matrix(preds, files)


def _matrix_sql(k: int) -> str:
    cols = ", ".join(f"max(CASE WHEN position = {i} THEN isFraud END) AS m{i}" for i in range(k))
    return f"""
WITH r AS ({RANKING_SQL})
SELECT TransactionID, {cols} FROM model_predictions JOIN r USING (file_name) GROUP BY TransactionID
"""


PREDICTION_MATRIX_SQL = _matrix_sql(30)


def _pair_table(spark: SparkSession, base_dir: str, value: str) -> DataFrame:
    preds = _predictions(spark, base_dir)
    ranked = B.ranked_files(preds)
    files = [name for _, name, _ in ranked]
    cols = [f"m{i}" for i in range(len(files))]
    moments = B.pairwise_moments(B.score_matrix(preds, files), cols)
    names = spark.createDataFrame([(i, name) for i, name, _ in ranked], "i int, name string")
    expr = B.correlation_expr() if value == "r" else B.covariance_expr()
    out = (
        moments.join(F.broadcast(names.withColumnsRenamed({"i": "a", "name": "file_a"})), on="a")
        .join(F.broadcast(names.withColumnsRenamed({"i": "b", "name": "file_b"})), on="b")
        .select("a", "b", "file_a", "file_b", "n", expr.alias(value))
    )
    return out


def prediction_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of score files over rows both score."""
    return _pair_table(spark, base_dir, "r").select("file_a", "file_b", F.col("n").alias("n_pairs"), "r")


def prediction_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample covariance of every ordered pair of score files over rows both score."""
    return _pair_table(spark, base_dir, "covariance").select(
        "file_a", "file_b", F.col("n").alias("n_pairs"), "covariance"
    )


_PAIRS_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM model_predictions),
p AS (SELECT a.file_name AS file_a, b.file_name AS file_b, a.isFraud AS x, b.isFraud AS y
      FROM model_predictions a JOIN model_predictions b USING (TransactionID)
      WHERE a.isFraud IS NOT NULL AND b.isFraud IS NOT NULL)
SELECT fa.file_name AS file_a, fb.file_name AS file_b, count(p.x) AS n_pairs, {value}
FROM f fa CROSS JOIN f fb LEFT JOIN p ON p.file_a = fa.file_name AND p.file_b = fb.file_name
GROUP BY fa.file_name, fb.file_name
"""
PREDICTION_CORRELATION_SQL = _PAIRS_SQL.format(
    value="CASE WHEN count(p.x) >= 2 AND var_pop(p.x) > 0 AND var_pop(p.y) > 0 THEN corr(p.x, p.y) END AS r"
)
PREDICTION_COVARIANCE_SQL = _PAIRS_SQL.format(
    value="CASE WHEN count(p.x) >= 2 THEN covar_samp(p.x, p.y) END AS covariance"
)


def prediction_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, range, mean, sample variance and population skewness/kurtosis of each score file."""
    preds = _predictions(spark, base_dir)
    x = F.col(B.SCORE)
    return preds.groupBy(FILE).agg(
        F.count(x).alias("n"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
        F.avg(x).alias("mean"),
        F.var_samp(x).alias("variance"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    )


PREDICTION_DESCRIBE_SQL = """
WITH m AS (SELECT file_name, isFraud AS x, avg(isFraud) OVER (PARTITION BY file_name) AS mu FROM model_predictions),
c AS (SELECT file_name, count(x) AS n, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
             var_samp(x) AS variance,
             avg(CASE WHEN x IS NOT NULL THEN (x - mu) * (x - mu) END) AS m2,
             avg(CASE WHEN x IS NOT NULL THEN (x - mu) * (x - mu) * (x - mu) END) AS m3,
             avg(CASE WHEN x IS NOT NULL THEN (x - mu) * (x - mu) * (x - mu) * (x - mu) END) AS m4
      FROM m GROUP BY file_name)
SELECT file_name, n, min_value, max_value, mean, CASE WHEN n >= 2 THEN variance END AS variance,
       CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
"""


def least_correlated_models(spark: SparkSession, base_dir: str, k: int = DIVERSE_K) -> DataFrame:
    """The k score files with the lowest mean correlation to all files (themselves included)."""
    pairs = _pair_table(spark, base_dir, "r")
    means = pairs.groupBy("a", "file_a").agg(F.avg("r").alias("mean_r"))
    # Means equal up to summation order (a renamed copy of a file) count as ties.
    order = Window.orderBy(F.round("mean_r", 12).asc_nulls_last(), F.col("a").asc())
    ranked = means.select((F.row_number().over(order)).cast("int").alias("rank_low"), F.col("file_a").alias(FILE), "mean_r")
    return ranked.where(F.col("rank_low") <= k)


LEAST_CORRELATED_MODELS_SQL = f"""
WITH c AS ({PREDICTION_CORRELATION_SQL}),
r AS ({RANKING_SQL}),
m AS (SELECT file_a AS file_name, avg(r) AS mean_r FROM c GROUP BY file_a)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(mean_r, 12) ASC NULLS LAST, position ASC) AS INTEGER) AS rank_low,
         file_name, mean_r
  FROM m JOIN r USING (file_name)) WHERE rank_low <= {DIVERSE_K}
"""


def _correlation_on_driver(spark: SparkSession, base_dir: str):
    preds = _predictions(spark, base_dir)
    ranked = B.ranked_files(preds)
    files = [name for _, name, _ in ranked]
    moments = B.pairwise_moments(B.score_matrix(preds, files), [f"m{i}" for i in range(len(files))])
    cells = moments.select("a", "b", B.correlation_expr().alias("r")).collect()
    return preds, ranked, B._matrix(cells, len(files), "r")


def prune_correlated(spark: SparkSession, base_dir: str, keep: int = PRUNE_KEEP) -> DataFrame:
    """Greedily drop the later of the most correlated pair until ``keep`` files remain."""
    _, ranked, r = _correlation_on_driver(spark, base_dir)
    dropped = B.prune_order(r, keep)
    rows = [(i, name, dropped[i]) for i, name, _ in ranked]
    return spark.createDataFrame(rows, "position int, file_name string, dropped_at int")


def optimal_weights(spark: SparkSession, base_dir: str, keep: int = PRUNE_KEEP) -> DataFrame:
    """Covariance-based optimal blend weights of the files kept by pruning.

    ``b_i = sqrt(C_ii v) (2 s_i - 1)``, ``w = C^-1 b``; C is the sample
    covariance over transactions every kept file scores, v = p - p^2 with p
    the share of label 1.
    """
    preds, ranked, r = _correlation_on_driver(spark, base_dir)
    dropped = B.prune_order(r, keep)
    kept = [(i, name, score) for i, name, score in ranked if dropped[i] is None]
    files = [name for _, name, _ in kept]
    cols = [f"m{i}" for i in range(len(files))]
    moments = B.pairwise_moments(B.score_matrix(preds, files), cols, complete_rows=True)
    cells = moments.select("a", "b", B.covariance_expr().alias("c")).collect()
    cov = B._matrix(cells, len(files), "c")
    labels = distinct_by_key(read_table(spark, base_dir, TRAIN_TRANSACTION).select(KEY, LABEL))
    p = labels.agg(F.avg(F.col(LABEL).cast("double")).alias("p")).collect()[0]["p"]
    scores = np.array([s for _, _, s in kept])
    b, w = B.optimal_weights(cov, scores, p - p * p)
    rows = [(name, float(s), float(bi), float(wi)) for (_, name, s), bi, wi in zip(kept, b, w)]
    return spark.createDataFrame(rows, "file_name string, score double, b double, weight double")


def prediction_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each score file's model name, parsed score and prediction quality counts."""
    preds = _predictions(spark, base_dir)
    test_ids = read_table(spark, base_dir, TEST_TRANSACTION).select(KEY).where(F.col(KEY).isNotNull()).distinct()
    n_test = test_ids.agg(F.count(F.lit(1)).alias("_n_test"))
    present = (
        preds.select(FILE, KEY).distinct()
        .join(test_ids.withColumn("_in_test", F.lit(1)), on=KEY, how="left")
        .groupBy(FILE).agg(F.count("_in_test").alias("_n_present"))
    )
    x = F.col(B.SCORE)
    stats = preds.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(x.isNull()).alias("n_null"),
        F.count_if(x <= 0).alias("n_nonpositive"),
    )
    out = stats.join(present, on=FILE, how="left").crossJoin(F.broadcast(n_test))
    return out.select(
        FILE,
        B.model_name(FILE).alias("model"),
        B.file_score(FILE).alias("score"),
        "n_rows",
        "n_null",
        "n_nonpositive",
        (F.col("_n_test") - F.coalesce(F.col("_n_present"), F.lit(0))).alias("n_missing"),
    )


PREDICTION_FILES_SQL = """
WITH t AS (SELECT DISTINCT TransactionID FROM test_transaction WHERE TransactionID IS NOT NULL),
f AS (SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE isFraud IS NULL) AS n_null,
             count(*) FILTER (WHERE isFraud <= 0) AS n_nonpositive FROM model_predictions GROUP BY file_name),
pr AS (SELECT file_name, count(DISTINCT TransactionID) AS n_present FROM model_predictions
       WHERE TransactionID IN (SELECT TransactionID FROM t) GROUP BY file_name)
SELECT file_name,
       CASE WHEN regexp_matches(file_name, '_0\\.[0-9]+\\.csv$')
            THEN regexp_extract(file_name, '^(.*)_0\\.[0-9]+\\.csv$', 1) END AS model,
       CASE WHEN regexp_matches(file_name, '_0\\.[0-9]+\\.csv$')
            THEN CAST('0.' || regexp_extract(file_name, '_0\\.([0-9]+)\\.csv$', 1) AS DOUBLE) END AS score,
       n_rows, n_null, n_nonpositive, (SELECT count(*) FROM t) - coalesce(n_present, 0) AS n_missing
FROM f LEFT JOIN pr USING (file_name)
"""


def submission_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check each score file against the submission template: missing, extra, repeated, invalid rows."""
    preds = _predictions(spark, base_dir)
    template = read_table(spark, base_dir, SAMPLE_SUBMISSION).select(KEY).distinct()
    n_template = template.agg(F.count(F.lit(1)).alias("_n_template"))
    x = F.col(B.SCORE)
    per_key = preds.groupBy(FILE, KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(x.isNull() | (x < 0) | (x > 1)).alias("_bad"),
    )
    flagged = per_key.join(template.withColumn("_in", F.lit(1)), on=KEY, how="left")
    per_file = flagged.groupBy(FILE).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.col("_in")).alias("_n_in"),
        F.count(F.lit(1)).alias("_n_ids"),
        F.count_if(F.col("_n") > 1).alias("n_repeated"),
        F.sum("_bad").alias("n_invalid"),
    )
    out = per_file.crossJoin(F.broadcast(n_template)).select(
        FILE,
        "n_rows",
        (F.col("_n_template") - F.col("_n_in")).alias("n_missing"),
        (F.col("_n_ids") - F.col("_n_in")).alias("n_extra"),
        "n_repeated",
        "n_invalid",
    )
    valid = (F.col("n_missing") == 0) & (F.col("n_extra") == 0) & (F.col("n_repeated") == 0) & (F.col("n_invalid") == 0)
    return out.withColumn("valid", valid)


SUBMISSION_CHECK_SQL = """
WITH t AS (SELECT DISTINCT TransactionID FROM sample_submission),
k AS (SELECT file_name, TransactionID, count(*) AS n,
             count(*) FILTER (WHERE isFraud IS NULL OR isFraud < 0 OR isFraud > 1) AS bad
      FROM model_predictions GROUP BY file_name, TransactionID),
f AS (SELECT file_name, sum(n) AS n_rows,
             count(*) FILTER (WHERE TransactionID IN (SELECT TransactionID FROM t)) AS n_in,
             count(*) AS n_ids, count(*) FILTER (WHERE n > 1) AS n_repeated, sum(bad) AS n_invalid
      FROM k GROUP BY file_name)
SELECT file_name, CAST(n_rows AS BIGINT) AS n_rows, (SELECT count(*) FROM t) - n_in AS n_missing,
       n_ids - n_in AS n_extra, n_repeated, CAST(n_invalid AS BIGINT) AS n_invalid,
       ((SELECT count(*) FROM t) - n_in = 0 AND n_ids - n_in = 0 AND n_repeated = 0 AND n_invalid = 0) AS valid
FROM f
"""


# ----------------------------------------------------------------- blended score files
SCORE_WEIGHT_POSITIONS = (0, 1, 3, 7, 26)
PAIR_BAND = (0.92, 0.97)
LOG_LINEAR_WEIGHTS = (0.3, 0.2, 0.5)


def geometric_blend(
    spark: SparkSession,
    base_dir: str,
    k: int = DIVERSE_K,
    band: tuple[float, float] = PAIR_BAND,
    positions: tuple[int, ...] = SCORE_WEIGHT_POSITIONS,
) -> DataFrame:
    """One blended score per transaction from three blends combined log-linearly.

    1. geometric mean of the k least-correlated files;
    2. pair blend: the m file pairs with ``band[0] <= r <= band[1]`` by ascending
       r, pair n weighted (m - n) / m, each pair the mean log of its two files;
    3. score-weighted mean of the files at the given rank positions.
    The three are combined as exp(0.3 ln b1 + 0.2 ln b2 + 0.5 ln b3).  Where a
    file lacks a score, its weight goes to the files that have one, and a score of
    0 counts as ``LEAST_SCORE``, so every scored transaction gets a blend.
    """
    preds, ranked, r = _correlation_on_driver(spark, base_dir)
    files = [name for _, name, _ in ranked]
    scores = [s for _, _, s in ranked]
    kk = len(files)
    if max(positions) >= kk:
        raise ValueError(f"positions {positions} need at least {max(positions) + 1} score files, found {kk}")
    mean_r = np.round(np.nanmean(r, axis=1), 12)
    diverse = sorted(range(kk), key=lambda i: (mean_r[i], i))[:k]
    pairs = sorted(
        ((r[i, j], i, j) for i in range(kk) for j in range(i + 1, kk) if band[0] <= r[i, j] <= band[1]),
    )
    if not pairs:
        raise ValueError(f"no pair of score files has a correlation in {band}")
    m = len(pairs)
    pair_w = np.zeros(kk)
    for n, (_, i, j) in enumerate(pairs):
        w = (m - n) / m
        pair_w[i] += w / 2
        pair_w[j] += w / 2
    cols = [f"m{i}" for i in range(kk)]
    matrix = B.score_matrix(preds, files)
    b1 = B.available_log_blend([cols[i] for i in diverse], [1.0] * len(diverse))
    used = [i for i in range(kk) if pair_w[i] > 0]
    b2 = B.available_log_blend([cols[i] for i in used], [pair_w[i] for i in used])
    b3 = B.available_mean([cols[i] for i in positions], [scores[i] for i in positions])
    blend = B.available_log_blend(["_b1", "_b2", "_b3"], LOG_LINEAR_WEIGHTS)
    staged = matrix.select(KEY, b1.alias("_b1"), b2.alias("_b2"), b3.alias("_b3"))
    return staged.select(KEY, blend.alias(LABEL))


def optimal_blend(spark: SparkSession, base_dir: str, keep: int = PRUNE_KEEP) -> DataFrame:
    """The kept score files, centred and projected on the optimal weights, then min-max scaled.

    A missing score counts as its file's mean, so every scored transaction gets a blend.
    """
    weights = optimal_weights(spark, base_dir, keep).collect()
    preds = _predictions(spark, base_dir)
    files = [w["file_name"] for w in weights]
    cols = [f"m{i}" for i in range(len(files))]
    matrix = B.score_matrix(preds, files)
    means = matrix.agg(*[F.avg(c).alias(f"_mu{i}") for i, c in enumerate(cols)])
    centred = matrix.crossJoin(F.broadcast(means))
    terms = [F.coalesce(F.col(c) - F.col(f"_mu{i}"), F.lit(0.0)) * F.lit(float(w["weight"])) for i, (c, w) in enumerate(zip(cols, weights))]
    raw = centred.select(KEY, sum(terms[1:], terms[0]).alias("_raw"))
    return B.min_max_scale(raw, "_raw", LABEL).select(KEY, LABEL)
