"""Hash trees of documents, against a plain recursive version."""

from __future__ import annotations

import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlens.llm.manifest import address, audit_documents, write_manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def _expected(rows):
    """Each source's root, and the root of all."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], _leaf(r))):
        trees.setdefault(row["source"], []).append(_leaf(row))
    subroots = {source: _root(leaves) for source, leaves in trees.items()}
    order = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    return subroots, _root([subroots[s] for s in order])


@pytest.mark.parametrize("leaves,height", [(1, 0), (5, 1), (17, 2), (300, 3), (4096, 3), (1, 3)])
def test_addresses_are_a_permutation_with_subtrees_side_by_side(leaves, height):
    places = [[address(level, i, leaves, height) for i in range(-(-leaves // 16**level))] for level in range(height + 1)]
    assert sorted(sum(places, [])) == list(range(sum(map(len, places))))
    assert places[height] == [0]
    if height == 3:
        # The lower half: each node of the first level stands right before its leaves.
        for number, place in enumerate(places[1]):
            below = places[0][number * 16 : number * 16 + 16]
            assert below == list(range(place + 1, place + 1 + len(below)))


@pytest.mark.parametrize("block_height", [1, 3])
def test_audit_finds_changed_and_missing_documents(spark, documents, block_height):
    rows = [(i, f"Text {i}", "en", "abc"[i % 3] if i % 50 else None) for i in range(900)]
    rows += [(1000, None, None, "é"), (1001, "", "de", "z"), (1002, "x" * 300_000, "fr", "z"), (5, "Text 5", "en", "c")]
    docs = documents(rows).withColumn("tree", F.lit("an extra column")).withColumn("position", F.lit(7))
    path = f"{tempfile.mkdtemp(prefix='cardlens-manifest-')}/m"
    write_manifest(docs, path, block_height)
    now = docs.where("doc_id <> 8").withColumn("text", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    found = audit_documents(now, path).collect()
    subroots, root = _expected(docs.collect())
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    assert len(found) == len(rows)
    assert {r["root"] for r in found} == {root}
    assert all(r["subroot"] == subroots[sources[r["doc_id"]]] for r in found)
    assert {r["doc_id"] for r in found if not r["verified"]} == {7, 8}
    assert [r["folded_root"] for r in found if r["doc_id"] == 8] == [None]


def test_no_documents_have_an_empty_manifest(spark, documents):
    path = f"{tempfile.mkdtemp(prefix='cardlens-manifest-')}/m"
    write_manifest(documents([]), path)
    assert audit_documents(documents([]), path).collect() == []
