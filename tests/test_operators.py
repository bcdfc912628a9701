"""Worked examples for the operators on small hand-built frames (odd rows included)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.functions import scalars as S
from cardlens.operators import blend as B
from cardlens.operators.encoders import (
    apply_bins,
    first_seen_codes,
    map_encode,
    quantile_thresholds,
    target_encode,
)
from cardlens.operators.features import Count, Feature, FirstSeen, GroupStat, build_features, fill
from cardlens.operators.groups import group_count, group_stats
from cardlens.operators.ranking import dense_position, running_total


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def ordered(df, key="id"):
    return [r.asDict() for r in df.orderBy(key).collect()]


def test_frequency_counts_and_null(spark):
    df = rows(spark, [(1, "b"), (2, None), (3, "a"), (4, "b")], "id int, v string")
    out = ordered(group_count(df, "v", "n"))
    assert [r["n"] for r in out] == [2, None, 1, 2]


def test_first_seen_codes_follow_row_order(spark):
    df = rows(spark, [(1, "b"), (2, None), (3, "a"), (4, "b")], "id int, v string")
    out = ordered(first_seen_codes(df, ["v"], ["id"], ["id"]))
    assert [r["v"] for r in out] == [0, None, 1, 0]


def test_first_seen_codes_dense_under_any_partitioning(spark):
    data = [(i, f"v{(i * 7) % 13}") for i in range(200)]
    a = first_seen_codes(rows(spark, data, "id int, v string").repartition(7), ["v"], ["id"], ["id"])
    b = first_seen_codes(rows(spark, data, "id int, v string").coalesce(1), ["v"], ["id"], ["id"])
    assert ordered(a) == ordered(b)
    codes = sorted({r["v"] for r in ordered(a)})
    assert codes == list(range(13))
    first = {}
    for i, v in data:
        first.setdefault(v, len(first))
    assert all(r["v"] == first[f"v{(r['id'] * 7) % 13}"] for r in ordered(a))


def test_target_mean_on_fit_rows_only(spark):
    df = rows(spark, [(1, "a", 1, 0), (2, "a", 0, 0), (3, "b", 0, 0), (4, "a", None, 1), (5, "b", None, 1),
                      (6, "c", None, 1)], "id int, v string, y int, split int")
    out = ordered(target_encode(df, "v", "y", "t", fit_filter=F.col("split") == 0))
    assert [r["t"] for r in out] == [0.5, 0.5, 0.0, 0.5, 0.0, None]


def test_regex_number_never_evaluates(spark):
    # Made-up codes for the test: a match, a NULL and a non-match.
    df = rows(spark, [(1, "M2"), (2, None), (3, "X"), (4, " M2"), (5, "M")], "id int, v string")
    out = ordered(df.select("id", S.regex_number("v", S.MATCH_CODE_PATTERN).alias("c")))
    assert [r["c"] for r in out] == [2, None, None, None, None]
    st = rows(spark, [(1, "match_status:-1"), (2, "a:1:+2"), (3, "x:")], "id int, v string")
    assert [r["c"] for r in ordered(st.select("id", S.regex_number("v", S.MATCH_STATUS_PATTERN).alias("c")))] == [-1, 2, None]


def test_interact_reads_missing_as_nan(spark):
    df = rows(spark, [(1, 1000, None), (2, 9500, 315.0), (3, 7, 2.5)], "id int, a long, b double")
    out = ordered(df.select("id", S.interact(S.num_text("a", False), S.num_text("b")).alias("k")))
    assert [r["k"] for r in out] == ["1000_nan", "9500_315", "7_2.5"]


@pytest.mark.parametrize(
    "values,bins,expected",
    [
        ([1, 2, 3, 4, 5, 6, 7, 8], 4, [0, 0, 0, 1, 1, 2, 2, 3]),
        ([5, 5, 5, 9, None], 2, [0, 0, 0, 1, 0]),
    ],
)
def test_equal_count_bins(spark, values, bins, expected):
    df = rows(spark, [(i, None if v is None else float(v)) for i, v in enumerate(values)], "id int, x double")
    th = quantile_thresholds(df, "x", [], bins)
    out = ordered(apply_bins(df, "x", th, [], "bin"))
    assert [r["bin"] for r in out] == expected


def test_group_mean_std_and_null_key(spark):
    df = rows(spark, [(1, "a", 1.0), (2, "a", 3.0), (3, "b", 5.0), (4, None, 7.0)], "id int, k string, x double")
    out = ordered(group_stats(df, "k", {"m": F.avg("x"), "s": F.stddev_samp("x")}))
    assert [r["m"] for r in out] == [2.0, 2.0, 5.0, None]
    assert [None if r["s"] is None else round(r["s"], 5) for r in out] == [1.41421, 1.41421, None, None]


def test_group_nunique_all_null_is_zero(spark):
    df = rows(spark, [(1, "a", 1.0), (2, "a", 1.0), (3, "b", None)], "id int, k string, x double")
    out = ordered(group_stats(df, "k", {"n": F.count_distinct("x")}))
    assert [r["n"] for r in out] == [1, 1, 0]


def test_decimal_places_and_cycles(spark):
    df = rows(spark, [(1, 59.0, 0), (2, 107.95, 86400), (3, 14.111, 691200)], "id int, x double, t long")
    out = ordered(df.select("id", S.decimal_places("x").alias("p"), S.day_of_week("t").alias("w"),
                            S.month_index("t").alias("m"), S.thousandths("x").alias("d")))
    assert [r["p"] for r in out] == [1, 2, 3]
    assert [r["w"] for r in out] == [6, 0, 0]
    assert [r["m"] for r in out] == [11, 12, 12]
    assert out[1]["d"] == 950
    m = rows(spark, [(1, 2764800)], "id int, t long").select(S.month_index("t").alias("m")).collect()[0]["m"]
    assert m == 13


def test_text_parsing(spark):
    # Made-up device and browser strings for the test.
    df = rows(spark, [(1, "LG-LS9 Build/Z", "chrome 63.0 for android"), (2, "rv:11.0", "opera"),
                      (3, None, "mobile safari 11.0")], "id int, d string, b string")
    name, version = S.device_parts("d")
    kind, ver, plat = S.browser_parts("b")
    out = ordered(df.select("id", name.alias("n"), version.alias("v"), S.device_brand(name).alias("brand"),
                            kind.alias("k"), ver.alias("bv"), plat.alias("p")))
    assert (out[0]["n"], out[0]["v"], out[0]["brand"]) == ("LG-LS9 Build", "Z", "LG")
    assert (out[1]["n"], out[1]["v"], out[1]["brand"]) == ("rv", "11.0", "rv")
    assert out[2]["n"] is None and out[2]["brand"] is None
    assert (out[0]["k"], out[0]["bv"], out[0]["p"]) == ("chrome", "63.0", "android")
    assert (out[1]["k"], out[1]["bv"], out[1]["p"]) == ("opera", None, None)
    assert (out[2]["k"], out[2]["bv"]) == ("mobile safari", "11.0")


def test_map_encode_unlisted_is_null(spark):
    df = rows(spark, [(1, "W"), (2, "w"), (3, None)], "id int, v string")
    out = ordered(df.select("id", map_encode("v", {"R": 0, "W": 3}).alias("c")))
    assert [r["c"] for r in out] == [3, None, None]


def test_prune_drops_later_of_most_correlated():
    r = np.array([[1.0, 0.99, 0.90], [0.99, 1.0, 0.95], [0.90, 0.95, 1.0]])
    assert B.prune_order(r, 2) == [None, 1, None]


def test_running_total_is_global(spark):
    data = [(i % 3, i, 1 + i % 4) for i in range(300)]
    df = rows(spark, data, "g int, o int, w int").repartition(5)
    out = {(r["g"], r["o"]): r["c"] for r in running_total(df, ["o"], "w", ["g"], out="c").collect()}
    for g in range(3):
        acc = 0
        for g2, o, w in sorted(d for d in data if d[0] == g):
            acc += w
            assert out[(g, o)] == acc
    pos = dense_position(rows(spark, [(i,) for i in range(50)], "o int"), ["o"]).collect()
    assert sorted(r["position"] for r in pos) == list(range(50))


def test_feature_modes(spark):
    df = rows(spark, [(1, 1)], "id int, x int")

    def add1(c):
        return c + 1

    def same(c):
        return c

    emit = build_features(df, [Feature("x", add1), Feature("x", same, "y")], "id", cut=False).collect()[0]
    assert (emit["x"], emit["y"]) == (2, 1)
    both = build_features(df, [Feature("x", add1, mode="both"), Feature("x", same, "y")], "id", cut=False).collect()[0]
    assert both["y"] == 2


def test_feature_frame_ops_batch(spark):
    df = rows(spark, [(1, "a", 1.0, 0), (2, "a", None, 0), (3, "b", 5.0, 1)], "id int, k string, x double, split int")
    specs = [
        Feature("k", Count(), "k_n"),
        Feature("k", FirstSeen(("split", "id")), "k_code", mode="both"),
        Feature(["x", "k"], [fill(-1, first_only=True), GroupStat("mean")], "x_mean"),
        Feature(["x", "k"], GroupStat("mean"), "x_mean_code"),
    ]
    out = ordered(build_features(df, specs, "id", cut=False))
    assert [r["k_n"] for r in out] == [2, 2, 1]
    assert [r["k_code"] for r in out] == [0, 0, 1]
    assert [r["x_mean"] for r in out] == [0.0, 0.0, 5.0]
    assert [r["x_mean_code"] for r in out] == [1.0, 1.0, 5.0]


def test_optimal_weights_solve():
    cov = np.array([[2.0, 0.5], [0.5, 1.0]])
    b, w = B.optimal_weights(cov, np.array([0.9, 0.8]), 0.2)
    assert np.allclose(cov @ w, b)
    with pytest.raises(ValueError):
        B.optimal_weights(np.ones((2, 2)), np.array([0.9, 0.8]), 0.2)


def test_pairwise_moments_match_numpy(spark):
    data = [(1, 0.1, 0.2), (2, 0.4, None), (3, 0.5, 0.1), (4, None, 0.7), (5, 0.9, 0.8)]
    df = rows(spark, data, "id int, m0 double, m1 double")
    cells = B.pairwise_moments(df, ["m0", "m1"]).select("a", "b", "n", B.correlation_expr().alias("r")).collect()
    got = {(c["a"], c["b"]): (c["n"], c["r"]) for c in cells}
    both = [(x, y) for _, x, y in data if x is not None and y is not None]
    r = np.corrcoef(np.array(both).T)[0, 1]
    assert got[(0, 1)][0] == 3 and math.isclose(got[(0, 1)][1], r, rel_tol=1e-9)
    assert got[(0, 0)][0] == 4 and math.isclose(got[(0, 0)][1], 1.0)
