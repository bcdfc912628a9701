"""Running values and column choices on made-up rows, against plain loops over them."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from cardlens.operators.running import count_earlier_higher, sums_before
from cardlens.plans.selection import auc_by_group, select_columns


def test_large_group_spans_ranges(spark):
    """One group holds most rows, so that it fills several ranges; one group has no name."""
    rng = random.Random(3)
    rows = [(i, rng.choice(["a"] * 8 + ["b", None]), rng.randrange(9)) for i in range(600)]
    found = sums_before(spark.createDataFrame(rows, "id int, g string, v long"), ["g"], ["id"], {"total": "v"}, {"top": "v"})
    expected = set()
    for i, g, v in rows:
        before = [w for j, h, w in rows if h == g and j < i]
        expected.add((i, g, v, sum(before), max(before, default=None)))
    assert {tuple(r) for r in found.collect()} == expected


def test_earlier_higher_counts(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("aaaab"), rng.randrange(40), rng.choice([None, 1.0, 2.5, 2.5, 7.0, 9.0])) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, g string, moment long, v double")
    found = {r["id"]: r["n"] for r in count_earlier_higher(table, "id", "g", "moment", "v", "n").collect()}
    for i, g, moment, v in rows:
        higher = sum(h == g and m < moment and None not in (v, w) and w > v for _, h, m, w in rows)
        assert found.get(i, 0) == higher


def test_nothing_in_nothing_out(spark):
    empty = spark.createDataFrame([], "id int, g string, moment long, v double")
    assert sums_before(empty, ["g"], ["id"], {"total": "moment"}).count() == 0
    assert count_earlier_higher(empty, "id", "g", "moment", "v", "n").count() == 0


def test_auc_turns_with_the_sign(spark):
    rows = [(1, 1, 5.0, -5.0, None), (1, 0, 5.0, -5.0, 1.0), (1, 0, 2.0, -2.0, None), (2, 1, 1.0, -1.0, None)]
    table = spark.createDataFrame(rows, "month int, label int, up double, down double, rare double")
    found = {(r["month"], r["column_name"]): tuple(r)[2:] for r in auc_by_group(table, ["up", "down", "rare"], "label", "month").collect()}
    assert found == {
        (1, "up"): (1, 2, 0.75), (1, "down"): (1, 2, 0.25), (1, "rare"): (0, 1, None),
        (2, "up"): (1, 0, None), (2, "down"): (1, 0, None), (2, "rare"): (0, 0, None),
    }


def test_kept_columns_stand_for_the_others(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 50, 300).astype(float)
    table = pd.DataFrame({
        "narrow": np.where(base > 25, base, np.nan),
        "wide": base,
        "turned": -2 * base,
        "other": rng.integers(0, 40, 300).astype(float),
        "constant": 4.0,
        "empty": np.nan,
    })
    columns = list(table)
    rows = spark.createDataFrame(table.astype(object).where(table.notna(), None).values.tolist(), ", ".join(f"{c} double" for c in columns))
    found = {r["column_name"]: (r["kept"], r["represented_by"]) for r in select_columns(rows, columns, 0.75).collect()}
    assert found == {
        "wide": (True, "wide"), "turned": (False, "wide"), "narrow": (False, "wide"),
        "other": (True, "other"), "constant": (False, None), "empty": (False, None),
    }
