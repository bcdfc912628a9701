"""Approximate nearest neighbours by inner product, from a small-world graph per shard.

Vectors are dealt to shards by a hash of their id.  Each shard keeps a hierarchical
navigable small-world graph: every level links its vectors to near and mutually diverse
neighbours, and each level's vectors are the first so many of the level below, so a
graph is a few flat arrays of neighbour numbers.  A search walks down the levels and
then widens on the lowest one; many queries walk side by side.  The query's results of
all shards are merged.

An extra component gives all vectors of a shard the same length.  The largest inner
product then belongs to the nearest vector, also where lengths differ.  Equal vectors
share one node, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import cut_lineage

NEIGHBOURS = 20
QUERY_STEP = 20
# Links of a vector on each level; one vector in so many also stands on the next level.
LINKS = 24
NEW_LINKS = 12
BUILD_WIDTH = 64
SEARCH_WIDTH = 192
# Vectors in a shard: at most the first number, and no more shards than cores need below the second.
MOST_SHARD_ROWS = 32768
FEWEST_SHARD_ROWS = 2048
QUERY_BLOCK = 2048
_TOGETHER = 512
_EXPANDED = 4

_INDEX = "dims int, shard int, ids array<long>, firsts array<int>, vectors array<double>, links array<int>, sizes array<int>"
_FOUND = "query_id long, vec_id long, score double"


def _level_sizes(count: int) -> list[int]:
    """How many vectors each level holds, from the top down."""
    sizes = [count]
    while sizes[0] > LINKS * LINKS:
        sizes.insert(0, ceil(sizes[0] / LINKS))
    return sizes


def _diverse(points: np.ndarray, centres: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """The links of each centre: candidates nearer to it than to any taken before, then the nearest others."""
    likeness = np.where(near >= 0, np.einsum("bd,bcd->bc", centres, points[near]), -np.inf)
    order = np.argsort(-likeness, axis=1, kind="stable")
    near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
    vectors = points[near]
    among = vectors @ vectors.transpose(0, 2, 1)
    taken = np.zeros(near.shape, dtype=bool)
    for j in range(near.shape[1]):
        taken[:, j] = np.where(taken, among[:, j], -np.inf).max(axis=1) < likeness[:, j]
    first = np.argsort(np.where(near < 0, 2, ~taken), axis=1, kind="stable")[:, :most]
    links = np.full((len(near), LINKS), -1, dtype=np.int32)
    links[:, : first.shape[1]] = np.take_along_axis(near, first, 1)
    return links


def _link_back(points: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the neighbours of new points to them; where there is no room, the diverse ones stay."""
    source, target = np.repeat(new, LINKS), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    nearness = np.einsum("nd,nd->n", points[source], points[target])
    order = np.lexsort((-nearness, target))
    source, target = source[order], target[order]
    nodes, first, row = np.unique(target, return_index=True, return_inverse=True)
    place = np.arange(len(target)) - first[row]
    fits = place < LINKS
    back = np.full((len(nodes), LINKS), -1, dtype=np.int32)
    back[row[fits], place[fits]] = source[fits]
    for begin in range(0, len(nodes), _TOGETHER):
        part = np.arange(begin, min(begin + _TOGETHER, len(nodes)))
        known = links[nodes[part]]
        added = np.where((back[part][:, :, None] == known[:, None, :]).any(axis=2), -1, back[part])
        every = np.concatenate([known, added], axis=1)
        every = np.take_along_axis(every, np.argsort(every < 0, axis=1, kind="stable"), 1)
        crowded = every[:, LINKS] >= 0
        links[nodes[part[~crowded]]] = every[~crowded, :LINKS]
        if crowded.any():
            links[nodes[part[crowded]]] = _diverse(points, points[nodes[part[crowded]]], every[crowded], LINKS)


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """The up to ``width`` nearest points that each query meets from its start, nearest first (-1: none)."""
    start = np.sort(start, axis=1)
    start[:, 1:][start[:, 1:] == start[:, :-1]] = -1
    seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
    np.put_along_axis(seen, start, True, 1)
    pool = np.full((len(queries), width), -1, dtype=np.int32)
    likeness = np.full(pool.shape, -np.inf, dtype=np.float32)
    pool[:, : start.shape[1]] = start
    likeness[:, : start.shape[1]] = np.where(start >= 0, np.einsum("bd,bcd->bc", queries, points[start]), -np.inf)
    ready = pool >= 0
    live = np.arange(len(queries))
    while len(live):
        chosen = np.argpartition(np.where(ready[live], -likeness[live], np.inf), _EXPANDED - 1, axis=1)[:, :_EXPANDED]
        nodes = np.where(np.take_along_axis(ready[live], chosen, 1), np.take_along_axis(pool[live], chosen, 1), -1)
        ready[live[:, None], chosen] = False
        near = np.sort(np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(live), -1), axis=1)
        fresh = (near >= 0) & ~seen[live[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(fresh)
        node = near[row, column]
        seen[live[row], node] = True
        found = np.full(near.shape, -np.inf, dtype=np.float32)
        found[row, column] = np.einsum("nd,nd->n", queries[live[row]], points[node])
        every = np.concatenate([likeness[live], found], axis=1)
        best = np.argpartition(-every, width - 1, axis=1)[:, :width]
        likeness[live] = np.take_along_axis(every, best, 1)
        pool[live] = np.take_along_axis(np.concatenate([pool[live], near], axis=1), best, 1)
        ready[live] = np.take_along_axis(np.concatenate([ready[live], fresh], axis=1), best, 1)
        live = live[ready[live].any(axis=1)]
    order = np.argsort(-likeness, axis=1, kind="stable")
    return np.where(np.isfinite(np.take_along_axis(likeness, order, 1)), np.take_along_axis(pool, order, 1), -1)


def _enter(points: np.ndarray, above: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where to start on the level below the given ones."""
    start = np.zeros((len(queries), 1), dtype=np.int32)
    for links in above:
        start = _walk(points, links, queries, start, 2 * _EXPANDED)[:, :_EXPANDED]
    return start


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """Neighbour numbers on each level, from the top down, of points of one length in random order."""
    graph: list[np.ndarray] = []
    for size in _level_sizes(len(points)):
        links = np.full((size, LINKS), -1, dtype=np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + min(_TOGETHER, max(done, 4 * LINKS))))
            among = points[new] @ points[new].T
            np.fill_diagonal(among, -np.inf)
            near = new[np.argsort(-among, axis=1)[:, : min(LINKS, len(new) - 1)]]
            if done:
                start = _enter(points, graph, points[new])
                start = np.concatenate([np.where(start < done, start, -1), np.zeros((len(new), 1), np.int32)], axis=1)
                near = np.concatenate([_walk(points, links[:done], points[new], start, BUILD_WIDTH), near], axis=1)
            links[new] = _diverse(points, points[new], near, NEW_LINKS)
            _link_back(points, links, new)
            done = new[-1] + 1
        graph.append(links)
    return graph


def search_graph(points: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Numbers of up to ``width`` points near each query, nearest first (-1: none)."""
    parts = np.array_split(queries, ceil(len(queries) / _TOGETHER))
    return np.concatenate([_walk(points, graph[-1], q, _enter(points, graph[:-1], q), width) for q in parts])


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled and with one more component, so that all have length 1."""
    longest = np.linalg.norm(vectors, axis=1).max()
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, rest]).astype(np.float32)


def _index(rows: pa.Table) -> pa.Table:
    """One shard's row of the index."""
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    vectors, node = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(0).permutation(len(vectors))
    node, vectors = np.argsort(mixed)[node.ravel()], vectors[mixed]
    order = np.lexsort((ids, node))
    graph = build_graph(_level(vectors))
    found = {
        "dims": rows["dims"][0].as_py(),
        "shard": rows["shard"][0].as_py(),
        "ids": ids[order],
        "firsts": np.searchsorted(node[order], np.arange(len(vectors) + 1)),
        "vectors": vectors.ravel(),
        "links": np.concatenate([links.ravel() for links in graph]),
        "sizes": [len(links) for links in graph],
    }
    types = pa.int32(), pa.int32(), *(pa.list_(t) for t in (pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.int32()))
    return pa.table({name: pa.array([value], kind) for (name, value), kind in zip(found.items(), types)})


def _nearest_ids(node: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, shard: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Turn found nodes into ids, score them in double precision and keep each query's nearest."""
    row, column = np.nonzero(node >= 0)
    node = node[row, column]
    score = np.zeros(len(node))
    for k in range(queries.shape[1]):
        score += queries[row, k] * shard["vectors"][node, k]
    # Of equal vectors only the smallest ids can be among the nearest, and one may be the query itself.
    copies = np.minimum(np.diff(shard["firsts"])[node], NEIGHBOURS + 1)
    copy = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    ids = shard["ids"][np.repeat(shard["firsts"][node], copies) + copy]
    row, score = np.repeat(row, copies), np.repeat(score, copies)
    other = ids != query_ids[row]
    row, score, ids = row[other], score[other], ids[other]
    order = np.lexsort((ids, -score, row))
    row, score, ids = row[order], score[order], ids[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < NEIGHBOURS
    return pa.RecordBatch.from_arrays(
        [pa.array(c[best]) for c in (query_ids[row], ids, score)], ["query_id", "vec_id", "score"]
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            names = ("ids", "firsts", "vectors", "links", "sizes", "query_ids", "queries")
            shard = {name: batch.column(name)[k].values.to_numpy() for name in names}
            query_ids = shard["query_ids"]
            queries = shard["queries"].reshape(len(query_ids), -1)
            shard["vectors"] = shard["vectors"].reshape(-1, queries.shape[1])
            ends = np.cumsum(shard["sizes"])[:-1] * LINKS
            graph = [links.reshape(-1, LINKS) for links in np.split(shard["links"], ends)]
            widened = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
            near = search_graph(_level(shard["vectors"]), graph, widened, SEARCH_WIDTH)
            yield _nearest_ids(near[:, : 2 * NEIGHBOURS], query_ids, queries, shard)


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard of ``vectors`` (vec_id, dims, vector), with its graph as flat arrays."""
    count = vectors.count()
    cores = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(ceil(count / MOST_SHARD_ROWS), min(cores, ceil(count / FEWEST_SHARD_ROWS)), 1)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    return cut_lineage(vectors.withColumn("shard", shard).groupBy("dims", "shard").applyInArrow(_index, _INDEX))


def search_index(index: DataFrame, queries: DataFrame) -> DataFrame:
    """The NEIGHBOURS nearest indexed vectors of each query (vec_id, dims, vector) but itself.

    Queries meet each shard in blocks, so neither side has to fit into one task.
    """
    blocks = max(ceil(queries.count() / QUERY_BLOCK), 1)
    member = F.collect_list(F.struct("vec_id", "vector"))
    grouped = queries.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(member.alias("members"))
    asked = grouped.select(
        "dims", F.col("members.vec_id").alias("query_ids"), F.flatten("members.vector").alias("queries")
    )
    met = index.select("dims", "shard").join(asked, "dims").join(index.hint("merge"), ["dims", "shard"])
    found = met.drop("dims", "shard").mapInArrow(_search, _FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= NEIGHBOURS)
        .select("query_id", "rank", "vec_id", "score")
    )


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, dims, vector) without vectors that are null, zero or hold null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return embeddings.where(usable).select("vec_id", F.size("embedding").alias("dims"), vector.alias("vector"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest neighbours, by inner product, of every embedding whose id is a multiple of QUERY_STEP.

    ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id.  All other
    usable embeddings are candidates, also those with the same vector; a query has
    fewer neighbours only if there are fewer.  Only vectors of the same length meet.
    """
    vectors = cut_lineage(usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet")))
    return search_index(build_index(vectors), vectors.where(F.col("vec_id") % QUERY_STEP == 0))
