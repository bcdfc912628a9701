"""Nearest neighbours from small-world graphs, against all inner products."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from cardlens.llm import nearest
from cardlens.llm.nearest import NEIGHBOURS, nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, shard string, dims string"


def _search(spark, rows):
    folder = tempfile.mkdtemp(prefix="cardlens-nearest-")
    spark.createDataFrame([(i, v, None, "extra", None) for i, v in rows], SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    found = {}
    for row in nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    return found


def _brute(rows, query):
    known = dict(rows)
    scores = [(-float(np.dot(np.array(v, float), np.array(known[query], float))), i) for i, v in rows if i != query]
    return [(i, -s) for s, i in sorted(scores)[:NEIGHBOURS]]


@pytest.mark.parametrize("stretch", [0.0, 0.5])
def test_finds_nearly_all_true_neighbours(spark, monkeypatch, stretch):
    monkeypatch.setattr(nearest, "FEWEST_SHARD_ROWS", 1000)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    vectors = centres[rng.integers(0, 12, 4000)] + rng.normal(size=(4000, 24))
    vectors *= np.exp(stretch * rng.normal(size=(4000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    found = _search(spark, rows)
    assert set(found) == set(range(0, 4000, 20))
    hits = [len({i for i, _ in found[q]} & {i for i, _ in _brute(rows, q)}) / NEIGHBOURS for q in found]
    assert np.mean(hits) >= 0.9


def test_equal_vectors_come_in_the_order_of_their_ids(spark):
    copies = [(i, [1.0, 2.0]) for i in range(300)]
    others = [(i, [0.5, float(i % 7)]) for i in range(300, 340)]
    rows = copies + others
    found = _search(spark, rows)
    for query in (0, 20, 280, 300):
        assert found[query] == _brute(rows, query)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0])]
    rows += [(20, [float("inf"), 1.0]), (40, [1.0, 1.0, 1.0]), (60, [2.0, 2.0])]
    found = _search(spark, rows)
    assert found == {0: [(60, 2.0), (1, 0.5)], 60: [(1, 3.0), (0, 2.0)]}


def test_no_vectors_have_no_neighbours(spark):
    assert _search(spark, []) == {}
