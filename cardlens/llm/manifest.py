"""A Merkle manifest of a document table: prove or refute any document in a few hashes.

Every source has a hash tree over its documents in ``doc_id`` order, and one more tree
joins the sources' roots.  Up to sixteen neighbouring nodes become their common hash.  A
tree is cut into blocks of aligned subtrees; the roots of blocks are the leaves of the
next layer of blocks, so no task ever holds more than one block of a tree.

Within a block the nodes stand in van Emde Boas order: the upper half of the levels
first, then each subtree of the lower half, and each of these parts likewise.  A node's
place follows from its level and number alone, and the way from a leaf to the root
touches few stretches of memory whatever the size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.ranking import dense_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
# A full block has this many levels above its leaves.
BLOCK_HEIGHT = 3
_HEX = 64

_BLOCKS = "tree string, block long, first long, blocks long, leaves int, height int, root string, nodes string"
_PATHS = "tree string, position long, digest string, subroot string, places array<int>, runs array<string>"
_AUDIT = "doc_id long, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"


def document_digest(*fields: str | Column) -> Column:
    """Hex SHA-256 of the fields' values, each after its length in bytes; a null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    marked = (F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)
    return F.sha2(F.concat(*marked), 256)


# ---------------------------------------------------------------- one block
def _counts(leaves: int, height: int) -> list[int]:
    """How many nodes each level has, from the leaves up."""
    return [-(-leaves // FANOUT**level) for level in range(height + 1)]


def address(level: int, number: int, leaves: int, height: int) -> int:
    """Place of a node, in van Emde Boas order, in a tree that is filled from the left."""
    counts = _counts(leaves, height)
    top, levels, root, place = height, height + 1, 0, 0
    while levels > 1:
        upper = levels // 2
        cut = top - upper
        if level > cut:
            levels = upper
            continue
        # Past the upper half, and past the full subtrees to the left of this one.
        for above in range(cut + 1, top + 1):
            width = FANOUT ** (top - above)
            place += min(counts[above], (root + 1) * width) - root * width
        subtree = number // FANOUT ** (cut - level)
        place += (subtree - root * FANOUT**upper) * sum(FANOUT**k for k in range(levels - upper))
        top, levels, root = cut, levels - upper, subtree
    return place


@cache
def _addresses(leaves: int, height: int) -> list[list[int]]:
    return [[address(level, i, leaves, height) for i in range(n)] for level, n in enumerate(_counts(leaves, height))]


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build_block(leaves: list[str], height: int) -> str:
    """All nodes over the leaves' digests, in van Emde Boas order."""
    levels = _addresses(len(leaves), height)
    nodes = [""] * sum(map(len, levels))
    for places in levels:
        for place, digest in zip(places, leaves):
            nodes[place] = digest
        leaves = [_hash("".join(leaves[i : i + FANOUT])) for i in range(0, len(leaves), FANOUT)]
    return "".join(nodes)


def block_paths(nodes: str, leaves: int, height: int) -> Iterator[tuple[str, list[int], list[str]]]:
    """For every leaf: its digest, and its place within each run of neighbours up to the block's root."""
    levels = [[nodes[p * _HEX : (p + 1) * _HEX] for p in places] for places in _addresses(leaves, height)]
    runs = [["".join(row[i : i + FANOUT]) for i in range(0, len(row), FANOUT)] for row in levels[:-1]]
    for leaf, digest in enumerate(levels[0]):
        numbers = [leaf // FANOUT**level for level in range(height)]
        yield digest, [n % FANOUT for n in numbers], [run[n // FANOUT] for run, n in zip(runs, numbers)]


def fold(digest: str, places: list[int], runs: list[str]) -> str:
    """The root that follows from a leaf and its neighbours on every level."""
    for place, run in zip(places, runs):
        digest = _hash(run[: place * _HEX] + digest + run[(place + 1) * _HEX :])
    return digest


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


_S, _L, _I = pa.string(), pa.int64(), pa.int32()


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            leaves = [leaf["digest"] for leaf in row["members"]]
            # Blocks with others beside them rise to one height, however few leaves the last one has.
            height = row["height"] if row["blocks"] > 1 else next(h for h in count() if FANOUT**h >= len(leaves))
            nodes = build_block(leaves, height)
            place = address(height, 0, len(leaves), height) * _HEX
            first = row["members"][0]["position"]
            found = row["tree"], row["block"], first, row["blocks"], len(leaves), height, nodes[place : place + _HEX], nodes
            names = ["tree", "block", "first", "blocks", "leaves", "height", "root", "nodes"]
            yield _batch([found], names, [_S, _L, _L, _L, _I, _I, _S, _S])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["tree", "position", "digest", "subroot", "places", "runs"]
    for batch in batches:
        for row in batch.to_pylist():
            paths = block_paths(row["nodes"], row["leaves"], row["height"])
            found = [
                (row["tree"], row["first"] + i, digest, row["subroot"], places + row["places"], runs + row["runs"])
                for i, (digest, places, runs) in enumerate(paths)
            ]
            yield _batch(found, names, [_S, _L, _S, _S, pa.list_(_I), pa.list_(_S)])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    for batch in batches:
        for row in batch.to_pylist():
            found = []
            paths = block_paths(row["nodes"], row["leaves"], row["height"])
            for member, (digest, places, runs) in zip(row["members"], paths):
                places, runs = places + row["places"], runs + row["runs"]
                proof = "".join(run[: p * _HEX] + run[(p + 1) * _HEX :] for p, run in zip(places, runs))
                folded = fold(member["found"], places, runs) if member["found"] else None
                found.append((member["doc_id"], digest, row["subroot"], row["top"], proof, folded, folded == row["top"]))
            yield _batch(found, names, [_L, _S, _S, _S, _S, _S, pa.bool_()])


# ---------------------------------------------------------------- whole trees
def _positions(leaves: DataFrame, order_by: list[str]) -> DataFrame:
    """Number the leaves of each tree from 0 and add the tree's ``total``."""
    ranked = dense_position(leaves, ["tree", *order_by], out="rank")
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("start"), F.count("*").alias("total"))
    return ranked.join(trees, "tree").withColumn("position", F.col("rank") - F.col("start")).drop("rank", "start")


def _in_blocks(leaves: DataFrame, height: int) -> DataFrame:
    """Add each leaf's ``block`` and how many ``blocks`` its tree has."""
    width = FANOUT**height
    return leaves.withColumns({"block": F.floor(F.col("position") / width), "blocks": F.ceil(F.col("total") / width)})


def _members(*columns: str) -> Column:
    """The leaves of one block in order: as many as a full block has, at most."""
    return F.array_sort(F.collect_list(F.struct("position", *columns))).alias("members")


def _write_layers(leaves: DataFrame, path: str, height: int) -> DataFrame:
    """Write blocks over the leaves, then over those blocks' roots, until each tree has one block; return the last."""
    spark, layer = leaves.sparkSession, 0
    while True:
        grouped = leaves.groupBy("tree", "block", "blocks").agg(_members("digest"))
        grouped.withColumn("height", F.lit(height)).mapInArrow(_grow, _BLOCKS).write.parquet(f"{path}/layer={layer}")
        blocks = spark.read.parquet(f"{path}/layer={layer}")
        if blocks.where("blocks > 1").isEmpty():
            return blocks
        roots = blocks.select("tree", F.col("block").alias("position"), F.col("blocks").alias("total"), F.col("root").alias("digest"))
        leaves = _in_blocks(roots, height)
        layer += 1


def write_manifest(documents: DataFrame, path: str, block_height: int = BLOCK_HEIGHT) -> None:
    """Write the hash trees of ``documents`` as Parquet tables into the new folder ``path``.

    Every row is a leaf, repeated ones too; rows that share an id stand in the order of
    their digests.  Documents without a source have a tree of their own, the first one.
    Only the columns in FIELDS count.  The hashes don't depend on ``block_height``.
    """
    spark = documents.sparkSession
    # Names sort like the sources' bytes, with the missing source first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")
    leaves = _positions(documents.select(tree, "doc_id", document_digest(*FIELDS).alias("digest")), ["doc_id", "digest"])
    _in_blocks(leaves, block_height).write.parquet(f"{path}/documents")
    subroots = _write_layers(spark.read.parquet(f"{path}/documents"), f"{path}/source-trees", block_height)
    sources = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("root").alias("digest"))
    _in_blocks(_positions(sources, ["source_tree"]), block_height).write.parquet(f"{path}/sources")
    _write_layers(spark.read.parquet(f"{path}/sources"), f"{path}/dataset-tree", block_height)


def _layers(spark: SparkSession, path: str) -> list[DataFrame]:
    """The tree's layers from the top down."""
    blocks = spark.read.parquet(path)
    last = blocks.agg(F.max("layer")).first()[0]
    return [] if last is None else [blocks.where(F.col("layer") == n) for n in range(last, -1, -1)]


def _with_paths(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    above = paths.select("tree", F.col("position").alias("block"), "subroot", "places", "runs")
    return blocks.join(above, ["tree", "block"])


def audit_documents(documents: DataFrame, path: str) -> DataFrame:
    """Check ``documents`` as they are now against the manifest in ``path``.

    One row per document of the manifest: its ``leaf``, its source's ``subroot`` and the
    ``root`` as written; ``proof``, the digests beside it from the leaf up to the root;
    ``folded_root``, which follows from the document as it is now and that proof; and
    whether it is ``verified``.  A document that is gone or has no id has no folded root
    and isn't verified.  Where an id has several rows now, an unchanged one counts
    first.  Documents that the manifest lacks are not listed.
    """
    spark = documents.sparkSession
    paths = spark.createDataFrame([("", 0, None, None, [], [])], _PATHS)
    top = None
    for blocks in _layers(spark, f"{path}/dataset-tree"):
        top = top or blocks.select("root").first()
        paths = _with_paths(blocks, paths).mapInArrow(_expand, _PATHS)
    sources = spark.read.parquet(f"{path}/sources").select("position", "source_tree")
    paths = sources.join(paths, "position").select(
        F.col("source_tree").alias("tree"), F.lit(0).alias("position"), F.col("digest").alias("subroot"), "places", "runs"
    )
    *upper, lowest = _layers(spark, f"{path}/source-trees") or [spark.createDataFrame([], _BLOCKS)]
    for blocks in upper:
        paths = _with_paths(blocks, paths).mapInArrow(_expand, _PATHS)
    now = documents.select("doc_id", document_digest(*FIELDS).alias("now")).groupBy("doc_id").agg(F.collect_set("now").alias("now"))
    leaves = spark.read.parquet(f"{path}/documents").join(now, "doc_id", "left")
    found = F.when(F.array_contains("now", F.col("digest")), F.col("digest")).otherwise(F.array_min("now"))
    members = leaves.withColumn("found", found).groupBy("tree", "block").agg(_members("doc_id", "found"))
    rows = _with_paths(lowest, paths).join(members, ["tree", "block"]).withColumn("top", F.lit(top and top[0]))
    return rows.select("nodes", "leaves", "height", "members", "places", "runs", "subroot", "top").mapInArrow(_verify, _AUDIT)
