"""Near-duplicate embeddings: all pairs above a cosine, by dual traversal of cover trees.

On unit vectors a cosine is a distance.  A cover tree holds nested sets of centres
whose radii halve from level to level; each centre knows how far its farthest
descendant lies.  Two trees are walked down together, and a pair of nodes is left as
soon as even their nearest descendants must lie too far apart, so no pair is missed.

The upper levels split each label into trees of bounded size.  Trees are built once
and then meet pair by pair as rows of a join, after the same bound has removed the
pairs of trees that lie too far apart as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.components import connected_components
from cardlens.session import cut_lineage

MIN_COSINE = 0.98
TREE_VECTORS = 2048
# The top level: at most so many centres, drawn from labels that need several trees.
MAX_TOP_CENTRES = 1024
RADII = (1.0, 0.5, 0.25, 0.125)
_SLACK = 1e-7

_TREE = (
    "tree long, label string, centre array<double>, radius double, ids array<long>, copies array<long>, "
    "vectors array<double>, sizes array<int>, parents array<int>, reaches array<double>"
)


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (one @ other.T), 0))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[int], list[np.ndarray], list[np.ndarray]]:
    """Order unit vectors so that each level is a prefix.

    Returns the order, the levels' sizes (the last holds all vectors), each level's
    parents on the level above, and the distance to each centre's farthest descendant.
    """
    apart = _distances(vectors, vectors)
    chosen, nearest, sizes = [0], apart[0].copy(), [1]
    for radius in RADII:
        while nearest[farthest := int(nearest.argmax())] > radius:
            chosen.append(farthest)
            np.minimum(nearest, apart[farthest], out=nearest)
        sizes.append(len(chosen))
    rest = np.setdiff1d(np.arange(len(vectors)), chosen)
    order = np.concatenate([chosen, rest]).astype(np.int64)
    sizes.append(len(vectors))
    apart = apart[np.ix_(order, order)]
    parents = [apart[:size, :above].argmin(axis=1) for above, size in pairwise(sizes)]
    centre, reaches = np.arange(len(vectors)), [np.zeros(len(vectors))]
    for above, up in zip(sizes[-2::-1], parents[::-1]):
        centre = up[centre]
        reach = np.zeros(above)
        np.maximum.at(reach, centre, apart[np.arange(len(vectors)), centre])
        reaches.insert(0, reach)
    return order, sizes, parents, reaches


def linked_pairs(one: dict, other: dict) -> np.ndarray:
    """Walk two trees down together; true where two vectors reach MIN_COSINE."""
    limit = np.sqrt(2 - 2 * MIN_COSINE) + _SLACK
    rows = columns = np.zeros(1, dtype=np.int64)
    alive = np.ones((1, 1), dtype=bool)
    for level in range(len(one["sizes"])):
        if level:
            sides = []
            for tree, nodes, used in ((one, rows, alive.any(axis=1)), (other, columns, alive.any(axis=0))):
                place = np.full(tree["sizes"][level - 1], -1)
                place[nodes[used]] = np.flatnonzero(used)
                above = place[tree["parents"][level - 1]]
                sides.append((np.flatnonzero(above >= 0), above[above >= 0]))
            (rows, upper), (columns, left) = sides
            alive = alive[np.ix_(upper, left)]
        reach = one["reaches"][level][rows][:, None] + other["reaches"][level][columns][None, :]
        cosines = one["vectors"][rows] @ other["vectors"][columns].T
        alive &= np.sqrt(np.maximum(2 - 2 * cosines, 0)) <= reach + limit
    linked = np.zeros((len(one["ids"]), len(other["ids"])), dtype=bool)
    linked[np.ix_(rows, columns)] = alive & (cosines >= MIN_COSINE)
    return linked


def _grow(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"].to_numpy())
    order, sizes, parents, reaches = build_tree(vectors)
    return pd.DataFrame(
        {
            "tree": [rows["tree"].iloc[0]],
            "label": [rows["label"].iloc[0]],
            "centre": [vectors[order[0]]],
            "radius": [float(reaches[0][0])],
            "ids": [rows["vec_id"].to_numpy()[order]],
            "copies": [rows["copies"].to_numpy()[order]],
            "vectors": [vectors[order].ravel()],
            "sizes": [np.array(sizes, dtype=np.int32)],
            "parents": [np.concatenate(parents).astype(np.int32)],
            "reaches": [np.concatenate(reaches)],
        }
    )


def _unpacked(row: pa.StructScalar) -> dict:
    tree = {name: row[name].values.to_numpy() for name in ("ids", "copies", "vectors", "sizes", "parents", "reaches")}
    sizes = tree["sizes"]
    return tree | {
        "vectors": tree["vectors"].reshape(sizes[-1], -1),
        "parents": np.split(tree["parents"], np.cumsum(sizes[1:-1])),
        "reaches": np.split(tree["reaches"], np.cumsum(sizes[:-1])),
    }


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of trees: each linked vector's number of links, and the smallest id it reaches there."""
    for batch in batches:
        for k in range(batch.num_rows):
            one, other = (_unpacked(batch.column(side)[k]) for side in ("one", "other"))
            same = batch.column("same")[k].as_py()
            linked = linked_pairs(one, other)
            if same:
                np.fill_diagonal(linked, False)
            a, b = linked.any(axis=1), linked.any(axis=0)
            linked = linked[np.ix_(a, b)]
            if not linked.size:
                continue
            left, right = one["ids"][a].copy(), other["ids"][b].copy()
            before = None
            while before is None or not np.array_equal(before, left):
                before = left.copy()
                right = np.minimum(right, np.where(linked, left[:, None], np.iinfo(np.int64).max).min(axis=0))
                left = np.minimum(left, np.where(linked, right[None, :], np.iinfo(np.int64).max).min(axis=1))
            found = [(one["ids"][a], linked @ other["copies"][b], left)]
            if not same:
                found.append((other["ids"][b], one["copies"][a] @ linked, right))
            for columns in found:
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["vec_id", "links", "least"])


def _with_tree(vectors: DataFrame) -> DataFrame:
    """Deal each label's vectors to trees: by the nearest centre of the top level, then evenly."""
    sizes = {r["label"]: r["count"] for r in vectors.groupBy("label").count().where(F.col("count") > TREE_VECTORS).orderBy(F.desc("count")).limit(MAX_TOP_CENTRES // 2).collect()}
    total = sum(sizes.values())
    wanted = {label: max(2, min(n // TREE_VECTORS, MAX_TOP_CENTRES * n // total)) for label, n in sizes.items()}
    centres: dict[str, np.ndarray] = {}
    for label, n in wanted.items():
        drawn = vectors.where(F.col("label") == label).select("vector").orderBy(F.xxhash64("vec_id")).limit(n).collect()
        centres[label] = np.array([r["vector"] for r in drawn])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cells = np.zeros(len(rows), dtype=np.int64)
            for label, places in rows.groupby("label").indices.items():
                if label in centres:
                    cells[places] = (np.stack(rows["vector"].iloc[places].to_numpy()) @ centres[label].T).argmax(axis=1)
            yield rows.assign(cell=cells)

    dealt = cut_lineage(vectors.mapInPandas(nearest, "vec_id long, label string, vector array<double>, copies long, cell long"))
    parts = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") / TREE_VECTORS).alias("parts"))
    return dealt.join(parts, ["label", "cell"]).withColumn(
        "tree", F.xxhash64("label", "cell", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    )


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is at least MIN_COSINE.

    Takes ``vec_id``, ``embedding`` and ``label``.  Returns one row per input row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable by links) and ``kept`` (true for that vector).  Vectors that are
    null, empty, zero, or hold a null or non-finite component, and those with a null
    label or id, link with nothing; so do vectors of different lengths.  Equal vectors
    count as one while trees are built and walked.
    """
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    largest = F.array_max(F.transform("embedding", F.abs))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (largest > 0)
    usable_rows = rows.where(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    groups = usable_rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    # Dividing by the largest component first keeps the squares finite.
    vectors = cut_lineage(
        groups.withColumn("scaled", F.transform("embedding", lambda x: x / largest))
        .withColumn("norm", norm)
        .select(
            F.col("first").alias("vec_id"),
            F.concat_ws(":", F.size("embedding"), "label").alias("label"),
            F.transform("scaled", lambda x: x / F.col("norm")).alias("vector"),
            "copies",
        )
    )
    trees = cut_lineage(_with_tree(vectors).groupBy("tree").applyInPandas(_grow, _TREE))

    tops = trees.select("tree", "label", "centre", "radius")
    cosine = F.aggregate(F.zip_with("centre", "other_centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    near = F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0))) <= F.col("radius") + F.col("other_radius") + float(np.sqrt(2 - 2 * MIN_COSINE)) + _SLACK
    meetings = tops.join(
        tops.select("label", *(F.col(c).alias(f"other_{c}") for c in ("tree", "centre", "radius"))), "label"
    ).where((F.col("tree") <= F.col("other_tree")) & near)
    body = F.struct("ids", "copies", "vectors", "sizes", "parents", "reaches")
    found = cut_lineage(
        meetings.select("tree", "other_tree")
        .join(trees.select("tree", body.alias("one")), "tree")
        .join(trees.select(F.col("tree").alias("other_tree"), body.alias("other")), "other_tree")
        .select("one", "other", (F.col("tree") == F.col("other_tree")).alias("same"))
        .mapInArrow(_meet, "vec_id long, links long, least long")
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    reached = connected_components(found, "vec_id", "least")
    results = groups.join(links, F.col("first") == links["vec_id"], "left").join(reached, F.col("first") == F.col("node"), "left").select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component"),
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return rows.join(results, ["label", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table; see :func:`near_vectors`."""
    return near_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
