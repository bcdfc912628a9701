"""Tables whose rows need far more room in memory than their files on disk."""

from __future__ import annotations

from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlens.operators import encoders
from cardlens.operators.groups import aggregate, group_stats
from cardlens.plans import group_features, selection
from cardlens.session import store_columns
from cardlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_parts_follow_the_room_of_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "PART_BYTES", 8_000)
    rows = spark.range(2_000).select(F.col("id").alias("TransactionID"), *(F.lit(None).cast("double").alias(f"V{i}") for i in range(9)))
    found = tables.distinct_by_key(rows.union(rows))
    assert found.rdd.getNumPartitions() == 2 * 2_000 * 10 * 8 // 8_000
    assert found.count() == 2_000


def test_holder_sketches_need_not_stay_in_memory_together(spark, tiny_dir):
    plan = group_features.approx_uid_distinct(spark, tiny_dir)._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan and "ObjectHashAggregate" in plan


def test_stored_columns_keep_rows_types_and_roles(spark):
    rows = spark.range(5).select("id", F.lit(None).cast("string").alias("text"), F.col("id").cast("int").alias("n", metadata={"feature": True}))
    stored = store_columns(rows)
    assert stored.dtypes == rows.dtypes and stored.schema["n"].metadata == {"feature": True}
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert "Scan parquet" in stored._jdf.queryExecution().toString()


@pytest.mark.parametrize("most", [0, 50_000])
def test_codes_are_looked_up_without_a_row_per_cell(spark, monkeypatch, most):
    monkeypatch.setattr(encoders, "BROADCAST_VALUES", most)
    rows = spark.createDataFrame([(1, 3, "b", 2.0), (0, 9, "a", None), (0, 2, None, 2.0), (1, 4, "a", -1.5)], "split int, id long, t string, n double")
    coded = encoders.with_first_seen_codes(rows, ["t", "n"], ["split", "id"], {"n": "n_code"})
    assert {r["id"]: (r["t"], r["n"], r["n_code"]) for r in coded.collect()} == {3: (1, 2.0, 0), 9: (0, None, None), 2: (None, 2.0, 0), 4: (0, -1.5, 1)}
    assert "pivot" not in _plan(coded) and ("strategy=broadcast" in _plan(coded)) == (most > 0)


def test_listings_of_distinct_values_carry_no_other_aggregates(spark):
    rows = spark.createDataFrame([("a", 1.0, "x", 1), ("a", 3.0, "y", 1), ("b", 5.0, None, 2)], "k string, amount double, t string, n int")
    found = aggregate(rows, ["k"], {"mean": F.avg("amount")}, {"texts": "t", "numbers": "n"})
    assert {tuple(r) for r in found.collect()} == {("a", 2.0, 2, 1), ("b", 5.0, 0, 1)}
    listings = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert listings and not any("amount" in line for line in listings)


def test_distinct_counts_are_given_back_to_rows(spark):
    rows = spark.createDataFrame([(1, "a", 7), (2, "a", 8), (3, None, 9)], "id int, k string, v int")
    found = group_stats(rows, "k", {"n": F.count("*")}, distinct={"kinds": "v"})
    assert {(r["id"], r["n"], r["kinds"]) for r in found.collect()} == {(1, 2, 2), (2, 2, 2), (3, None, None)}


def test_power_by_month_comes_from_counted_batches(spark):
    data = [(1, 1, 3.0), (1, 0, 3.0), (1, 0, 1.0), (1, 1, None), (2, 1, 5.0), (2, None, 4.0)]
    found = selection.auc_by_group(spark.createDataFrame(data, "month int, label int, v double"), ["v"], "label", "month")
    assert {tuple(r) for r in found.collect()} == {(1, "v", 1, 2, 0.75), (2, "v", 1, 0, None)}
