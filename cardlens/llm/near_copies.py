"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

Every shingle ranks all signature slots by a permutation of its own and offers
slot ``k`` the value ``rank + fraction``; a slot keeps the smallest offer.  As a
shingle gives each rank away once, the slots are negatively correlated and the
similarity estimate varies less than with independent hashes.  Ranks are handed
out from the lowest upwards, for all texts of a chunk at once, and a text stops
as soon as each of its slots has an offer: no later rank could be smaller.

The permutations are ``(a * rank + b) mod 131`` with ``a`` and ``b`` taken from
the shingle's hash.  Modulo a prime, any two slots then get each pair of distinct
ranks equally often, as with fully random permutations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.broadcasts import broadcast_if_few
from cardlens.llm.components import connected_components
from cardlens.llm.word_hashes import BETWEEN_SPACES, mixed, shingle_hashes, text_chunks, word_hashes
from cardlens.session import cut_lineage

SLOTS = 131
BANDS = 32
BAND_SLOTS = 4
MIN_PERCENT = 75
BROADCAST_IDS = 1_000_000
# A shingle is rare while at most so many documents in question have it.
RARE_MEMBERS = 8

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of slots per text; text i has shingles[ends[i]:ends[i + 1]].  Without shingles: all ones."""
    rows = len(ends) - 1
    found = np.full(rows * SLOTS, _EMPTY, dtype=np.uint64)
    row = np.repeat(np.arange(rows), np.diff(ends))
    scale = shingles % np.uint64(SLOTS - 1) + np.uint64(1)
    shift = (shingles >> np.uint64(32)) % np.uint64(SLOTS)
    for rank in range(SLOTS):
        slot = ((scale * np.uint64(rank) + shift) % np.uint64(SLOTS)).astype(np.int64)
        fraction = mixed(shingles ^ mixed(np.array([rank + 1], dtype=np.uint64))) >> np.uint64(8)
        np.minimum.at(found, row * SLOTS + slot, (np.uint64(rank) << np.uint64(56)) | fraction)
        waiting = (found.reshape(rows, SLOTS) == _EMPTY).any(axis=1)[row]
        if not waiting.any():
            break
        if not waiting.all():
            shingles, row, scale, shift = shingles[waiting], row[waiting], scale[waiting], shift[waiting]
    return found.reshape(rows, SLOTS)


def band_keys(slots: np.ndarray) -> np.ndarray:
    """Hash each run of BAND_SLOTS slots, with its band number, to one key."""
    bands = slots[:, : BANDS * BAND_SLOTS].reshape(len(slots), BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, bands.shape[:2])
    for k in range(BAND_SLOTS):
        keys = mixed(keys + bands[:, :, k])
    return keys.view(np.int64)


def _distinct_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each chunk of texts: the sorted distinct shingles of all, and where each text's end."""
    for _, _, content, bounds in text_chunks(texts):
        shingles, ends = shingle_hashes(*word_hashes(content, bounds, BETWEEN_SPACES))
        sets = [np.unique(shingles[low:high]) for low, high in zip(ends[:-1], ends[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for shingles, ends in _distinct_shingles(batch.column("text")):
            total = np.concatenate([[0], np.cumsum(shingles, dtype=np.uint64)]).astype(np.uint64)
            other = np.concatenate([[0], np.cumsum(mixed(shingles + _STEP), dtype=np.uint64)]).astype(np.uint64)
            keys = band_keys(signatures(shingles, ends))
            rows = len(ends) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(row, rows),
                    pa.array(np.diff(ends)),
                    pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)),
                    pa.array((other[ends[1:]] - other[ends[:-1]]).view(np.int64)),
                    _lists(keys.reshape(-1), np.arange(rows + 1) * BANDS),
                ],
                names=["id", "n_shingles", "set_sum", "set_mix", "bands"],
            )
            row += rows


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for shingles, ends in _distinct_shingles(batch.column("text")):
            ids = batch.column("id").slice(row, len(ends) - 1)
            yield pa.RecordBatch.from_arrays([ids, _lists(shingles, ends)], names=["id", "shingles"])
            row += len(ends) - 1


def _sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets of the documents that ``ids`` lists."""
    wanted = broadcast_if_few(cut_lineage(ids.distinct()), BROADCAST_IDS)
    return cut_lineage(
        texts.join(wanted, "id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<long>")
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets are similar enough."""
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * shared >= MIN_PERCENT * (F.size("x") + F.size("y") - shared))
        .select("a", "b")
    )


def _similar_sizes(one: str, other: str) -> F.Column:
    """Sets can only be similar enough if their sizes are."""
    return 100 * F.least(one, other) >= MIN_PERCENT * F.greatest(one, other)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of 0.75 or more.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (smallest id reachable over such links) and ``kept`` (true for that document).
    Words are separated by ASCII white space and A-Z equal a-z.  A text of one to
    four words is one shingle.  Null, empty and blank texts have no shingles and
    stand alone, as do rows without an id.  Repeated rows share one result.

    Documents with equal sets count as one from the start.  Candidates share a
    band of the signature; a pair at the threshold is missed about five times in
    a million.  Within a band, members are first compared with its smallest
    document only; then pairs that still lie in different components are compared
    too, so no link between components stays unseen and a large group of copies
    never turns into all its pairs.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(
        texts.mapInArrow(_sketch, "id long, n_shingles long, set_sum long, set_mix long, bands array<long>")
    )
    same_set = ["n_shingles", "set_sum", "set_mix"]
    firsts = sketches.where("id is not null and n_shingles > 0").groupBy(*same_set).agg(
        F.min("id").alias("first"), F.first("bands").alias("bands")
    )
    firsts = cut_lineage(firsts)
    members = firsts.select("first", "n_shingles", F.explode("bands").alias("band"))
    bands = (
        members.groupBy("band")
        .agg(F.min(F.struct("first", "n_shingles")).alias("least"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", F.col("least.first").alias("least"), F.col("least.n_shingles").alias("least_size"))
    )
    members = cut_lineage(members.join(bands, "band"))

    to_least = cut_lineage(
        members.where((F.col("first") != F.col("least")) & _similar_sizes("n_shingles", "least_size"))
        .select(F.col("least").alias("a"), F.col("first").alias("b"))
        .distinct()
    )
    ends = to_least.select(F.col("a").alias("id")).unionByName(to_least.select(F.col("b").alias("id")))
    links = cut_lineage(_verified(to_least, _sets(texts, ends)))
    grouped = members.join(connected_components(links, "a", "b"), F.col("first") == F.col("node"), "left").select(
        "band", "first", "n_shingles", F.coalesce("component", "first").alias("component")
    )
    apart = cut_lineage(_in_mixed_bands(grouped))
    sets = _sets(texts, apart.select(F.col("first").alias("id")))
    across = cut_lineage(_pairs_across(apart, sets).join(to_least, ["a", "b"], "left_anti"))
    links = links.unionByName(_verified(across, sets))

    reached = firsts.join(connected_components(links, "a", "b"), F.col("first") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.drop("bands").join(reached, same_set, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _in_mixed_bands(members: DataFrame) -> DataFrame:
    """Members of the bands that hold documents of several components."""
    bands = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(bands.where("low < high").select("band"), "band", "left_semi")


def _pairs_across(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that lie in different components and may be similar enough.

    Copies that were each changed in places of their own share a band with each other
    but are no match, and a large group has very many such pairs.  So shingles are told
    apart by how many members have them.  Pairs that share a rare one are listed by that
    shingle.  The others share common ones at most, which bounds their intersection and
    leaves few of the pairs that meet in a band.
    """
    shingles = cut_lineage(sets.select("id", F.explode("shingles").alias("shingle")))
    rare = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE_MEMBERS)
    uncommon = cut_lineage(shingles.join(rare, "shingle"))
    counts = uncommon.groupBy("id").agg(F.count_if(F.col("n") == 1).alias("own"), F.count("*").alias("uncommon"))
    texts = members.select(F.col("first").alias("id"), "n_shingles", "component").distinct().join(counts, "id", "left")
    texts = cut_lineage(
        texts.select(
            "id",
            "component",
            "n_shingles",
            (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("shareable"),
            (F.col("n_shingles") - F.coalesce("uncommon", F.lit(0))).alias("common"),
        )
    )

    def paired(pairs: DataFrame, bound: str) -> DataFrame:
        one, two = (texts.select(*(F.col(c).alias(f"{side}_{c}") for c in texts.columns)) for side in ("one", "two"))
        most = F.least(f"one_{bound}", f"two_{bound}")
        return (
            pairs.join(one, F.col("one") == F.col("one_id"))
            .join(two, F.col("two") == F.col("two_id"))
            .where("one_component <> two_component")
            .where(100 * most >= MIN_PERCENT * (F.col("one_n_shingles") + F.col("two_n_shingles") - most))
            .select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"))
        )

    owners = uncommon.where("n > 1").groupBy("shingle").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    listed = owners.select("ids").distinct().select("ids", F.explode("ids").alias("one")).select("one", F.explode("ids").alias("two"))
    by_shingle = paired(listed.where("one < two").distinct(), "shareable")

    able = members.join(texts.select(F.col("id").alias("first"), "common"), "first").where(
        100 * F.col("common") >= MIN_PERCENT * F.col("n_shingles")
    )
    able = cut_lineage(able.select("band", "component", "first", "n_shingles", "common"))
    shared_bands = able.groupBy("first").agg(F.collect_set("band").alias("bands"))
    # Most members of a band lie in one component, and pairs within it need no look.
    main = (
        able.groupBy("band", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.max(F.struct("n", "component")).alias("main"))
        .select("band", F.col("main.component").alias("main"))
    )
    able = cut_lineage(able.join(shared_bands, "first").join(main, "band"))
    one, two = (
        able.select("band", "main", *(F.col(c).alias(f"{side}_{c}") for c in ("first", "component", "n_shingles", "common", "bands")))
        for side in ("one", "two")
    )
    most = F.least("one_common", "two_common")
    by_band = (
        one.where("one_component <> main")
        .join(two.drop("main"), "band")
        .where("one_component <> two_component and (two_component = main or one_first < two_first)")
        .where(100 * most >= MIN_PERCENT * (F.col("one_n_shingles") + F.col("two_n_shingles") - most))
        # A pair that meets in several bands counts in the first of them.
        .where(F.array_min(F.array_intersect("one_bands", "two_bands")) == F.col("band"))
        .select(F.least("one_first", "two_first").alias("a"), F.greatest("one_first", "two_first").alias("b"))
    )
    return by_band.unionByName(by_shingle).distinct()


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table; see :func:`near_copies`."""
    return near_copies(spark.read.parquet(f"{base_dir}/documents.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    dropped = cut_lineage(near_copies(docs).where("not kept").select("doc_id").distinct())
    dropped = broadcast_if_few(dropped, BROADCAST_IDS)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
