"""Laws of the jobs whose results are not fixed exactly (approximations, folds, pruning, weights)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardlens.plans import blending, group_features


def test_approx_distinct_within_bound(spark, small_dir):
    exact = {r["uid"]: r for r in group_features.uid_entity_stats(spark, small_dir).collect()}
    cols = [c for c in exact[next(iter(exact))].asDict() if c.startswith("uid_") and c.endswith("_ct")]
    for r in group_features.approx_uid_distinct(spark, small_dir).collect():
        e = exact[r["uid"]]
        assert r["uid_FE"] == e["uid_FE"]
        for c in cols:
            assert abs(r[c] - e[c]) <= max(1, 0.1 * e[c])
            assert r[c] <= r["uid_FE"]
            if e[c] == 0:
                assert r[c] == 0


def test_prune_keeps_ten_and_never_a_copy_pair(spark, small_dir):
    rows = blending.prune_correlated(spark, small_dir).collect()
    kept = [r for r in rows if r["dropped_at"] is None]
    assert len(kept) == 10
    assert sorted(r["dropped_at"] for r in rows if r["dropped_at"] is not None) == list(range(1, len(rows) - 9))
    corr = blending.prediction_correlation(spark, small_dir)
    kept_names = [r["file_name"] for r in kept]
    pairs = corr.where(F.col("file_a").isin(kept_names) & F.col("file_b").isin(kept_names) & (F.col("file_a") != F.col("file_b")))
    assert pairs.where(F.col("r") > 1 - 1e-12).count() == 0


def test_optimal_weights_solve_the_system(spark, small_dir):
    w = blending.optimal_weights(spark, small_dir).toPandas()
    assert len(w) == 10
    cov = blending.prediction_covariance(spark, small_dir).toPandas()
    names = list(w["file_name"])
    preds = spark.read.parquet(f"{small_dir}/model_predictions.parquet").where(F.col("file_name").isin(names)).toPandas()
    wide = preds.pivot(index="TransactionID", columns="file_name", values="isFraud")[names].dropna()
    c = np.cov(wide.to_numpy().T)
    assert np.allclose(c @ w["weight"].to_numpy(), w["b"].to_numpy(), rtol=1e-6, atol=1e-9)
    assert len(cov) == 900


@pytest.mark.parametrize("query", [group_features.uid_spend_profile])
def test_results_ignore_partitioning(spark, tiny_dir, query):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = query(spark, tiny_dir).toPandas().sort_values("TransactionID").reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = query(spark, tiny_dir).toPandas().sort_values("TransactionID").reset_index(drop=True)
    # Floating sums may differ in the last bits with the summation order.
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9, atol=1e-9)
