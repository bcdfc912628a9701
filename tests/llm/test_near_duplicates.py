"""Near-duplicate texts and vectors against brute-force versions; all rows are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from cardlens.llm.components import connected_components
from cardlens.llm.near_copies import near_copies
from cardlens.llm.near_vectors import MIN_COSINE, build_tree, near_vectors


def _components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_chain_is_one_component_and_odd_links_are_ignored(spark):
    links = [(k, k + 1) for k in range(40)] + [(7, 7), (90, 80), (80, 90)]
    frame = spark.createDataFrame([*links, (None, 3)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(frame, "x", "y").collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_near_copies_match_brute_force(spark, documents):
    draw = random.Random(5)
    base = [f"w{draw.randrange(900)}" for _ in range(80)]
    texts = ["", None, "   ", "one two", "One  TWO", " ".join(base), " ".join(base)]
    for changes in (1, 1, 2, 2, 3, 3, 4, 5, 8) * 4:
        words = list(base)
        for _ in range(changes):
            words[draw.randrange(80)] = f"x{draw.randrange(9)}"
        texts.append(" ".join(words))
    texts.append("long " * 30_000)
    docs = documents([(i, t, "en", "s") for i, t in enumerate(texts)]).selectExpr("*", "1 as component_id", "2 as first")
    found = {r["doc_id"]: r for r in near_copies(docs).collect()}
    sets = {i: _shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets
    }
    assert near_copies(docs.limit(0)).count() == 0


def test_cover_tree_levels_reach_all_descendants():
    vectors = np.random.default_rng(1).normal(size=(200, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    order, sizes, parents, reaches = build_tree(vectors)
    assert sorted(order) == list(range(200)) and sizes[-1] == 200
    centre = np.arange(200)
    for level in range(len(sizes) - 2, -1, -1):
        centre = parents[level][centre]
        apart = np.linalg.norm(vectors[order] - vectors[order][centre], axis=1)
        assert (apart <= reaches[level][centre] + 1e-6).all()


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 12))
    vectors = [(centres[k % 6] + draw.normal(size=12) * 0.08 * (k % 5)).tolist() for k in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, vectors[0], None), (202, None, 0), (203, [0.0] * 12, 0), (204, [], 0)]
    rows += [(205, [float("nan")] * 12, 0), (206, [None] * 12, 0), (207, vectors[0][:5], 0), (208, [v * 1e30 for v in vectors[0]], 0)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 201 or i == 208)}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if labels[a] == labels[b] and unit[a] @ unit[b] >= MIN_COSINE]
    expected = _components([r[0] for r in rows], links)
    for i, row in found.items():
        assert (row["n_links"], row["component_id"], row["kept"]) == (sum(i in x for x in links), expected[i], expected[i] == i)
    assert len(found) == len(rows) and len(links) > 100
