"""Toxicity categories by a chain of linear models over the words and word beginnings of whole texts.

The categories are predicted one after the other, and each model also sees the
probabilities given for the earlier categories.  While a later model is trained,
those probabilities come from models that did not see the row, so it learns how
far to trust them on new texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.word_hashes import LETTERS_AND_DIGITS, mixed, text_chunks, word_beginnings, word_hashes
from cardlens.session import cut_lineage

FOLDS = 3
# Lengths in bytes of the word beginnings, and how many words make several.
BEGINNINGS = (5, 7)
SEVERAL = (2, 4)
# Bounds of the training sample and of the traits that a model may use.
MAX_LABELLED = 20_000
MAX_TRAITS = 4096
# A trait is used if its chi-squared statistic for a category reaches this without any one fold.
MIN_ASSOCIATION = 15.0
MIN_PROBABILITY = 0.5


@dataclass(frozen=True)
class ChainLink:
    """One category's model: weights of the traits, then of the earlier categories' probabilities."""

    category: str
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class ToxicityModel:
    traits: np.ndarray
    links: list[ChainLink]


def _traits(content: np.ndarray, bounds: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct traits of each text, as (text's row, trait).

    A trait is a word, the beginning of a word, or a beginning that several
    different words of the text share; the last two carry over to compounds and
    inflected forms that no training text holds.  The two lowest bits tell the kind.
    ``wanted`` may name the traits of interest, as :func:`_filter_of` gives them.
    """
    words, starts = word_hashes(content, bounds, LETTERS_AND_DIGITS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
    owner = mixed(text.astype(np.uint64) + np.uint64(1))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for length in (None, *BEGINNINGS):
        hashes = words if length is None else word_beginnings(content, bounds, LETTERS_AND_DIGITS, length)
        at = np.arange(len(words)) if wanted is None else np.flatnonzero(wanted[_bucket(hashes)])
        at = at[np.unique(words[at] ^ owner[at], return_index=True)[1]]
        if length is None:
            found.append((text[at], words[at] | _KIND))
            continue
        _, first, times = np.unique(hashes[at] ^ owner[at], return_index=True, return_counts=True)
        at = at[first]
        for kind, many in enumerate((1, *SEVERAL)):
            shared = at[times >= many]
            found.append((text[shared], (hashes[shared] & ~_KIND) | np.uint64(kind)))
    return np.concatenate([t for t, _ in found]), np.concatenate([x for _, x in found])


_KIND = np.uint64(3)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(2)) & np.uint64(0xFFFF)


def _filter_of(traits: np.ndarray) -> np.ndarray:
    """Marks the buckets of ``traits``; most other hashes fall into unmarked ones."""
    marked = np.zeros(1 << 16, dtype=bool)
    marked[_bucket(traits)] = True
    return marked


def _places(known: np.ndarray, traits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which traits the sorted ``known`` ones include, and their places there."""
    at = np.minimum(np.searchsorted(known, traits), len(known) - 1)
    hits = np.flatnonzero(known[at] == traits)
    return hits, at[hits]


def _trait_lister(known: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces each text by its traits, or by the places of those that are known."""
    wanted = None if known is None else _filter_of(known)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, content, bounds in text_chunks(batch.column("text")):
                text, traits = _traits(content, bounds, wanted)
                if known is not None:
                    hits, traits = _places(known, traits)
                    text = text[hits]
                order = np.lexsort((traits, text))
                ends = np.searchsorted(text[order], np.arange(end - row + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(traits[order].view(np.int64)))
                others = [batch.column(k).slice(row, end - row) for k in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*others, lists], names=[*batch.schema.names[:-1], "traits"])

    return replace


def _labelled_texts(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Fold, categories and text of at most about MAX_LABELLED labelled documents."""
    known = labels.where(" and ".join(f"`{c}` is not null" for c in ["doc_id", *categories])).select(
        "doc_id", *(F.col(c).cast("double").alias(c) for c in categories)
    )
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).dropDuplicates(["doc_id"])
    fold = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).cast("int")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(fold.alias("fold"), *categories, "text")


def _with_traits(texts: DataFrame, categories: list[str], known: np.ndarray | None = None) -> DataFrame:
    schema = f"fold int, {', '.join(f'`{c}` double' for c in categories)}, traits array<long>"
    return texts.mapInArrow(_trait_lister(known), schema)


def _telling_traits(rows: DataFrame, categories: list[str]) -> np.ndarray:
    """Traits that go with a category in the training rows, whichever fold is left out."""
    folds = range(FOLDS)
    sums = [F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)]
    totals = {r["fold"]: r for r in rows.groupBy("fold").agg(*sums).collect()}
    counts = rows.select("fold", *categories, F.explode("traits").alias("trait")).groupBy("trait").agg(
        *(F.count_if(F.col("fold") == f).alias(f"n{f}") for f in folds),
        *(F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}{f}") for c in categories for f in folds),
    )

    def association(category: str, left_out: int) -> F.Column:
        others = [f for f in folds if f != left_out and f in totals]
        n, positive = (float(sum(totals[f][k] for f in others)) for k in ("n", category))
        here = sum((F.col(f"n{f}") for f in others), F.lit(0.0))
        both = sum((F.col(f"{category}{f}") for f in others), F.lit(0.0))
        spread = here * (n - here) * positive * (n - positive)
        return F.when(spread > 0, n * F.pow(n * both - here * positive, 2) / spread).otherwise(0.0)

    strength = F.greatest(*(F.least(*(association(c, f) for f in folds)) for c in categories), F.lit(0.0))
    best = counts.select("trait", strength.alias("strength")).where(F.col("strength") >= MIN_ASSOCIATION)
    found = best.orderBy(F.desc("strength"), "trait").limit(MAX_TRAITS).toPandas()["trait"].to_numpy(dtype=np.int64)
    return np.sort(found.view(np.uint64))


def _vectors(texts: DataFrame, known: np.ndarray, categories: list[str]) -> DataFrame:
    """Training rows as sparse vectors, with room for the earlier categories' probabilities.

    The traits are stored first, so that no task needs two Python workers at once.
    """
    size = len(known) + len(categories)
    vector = F.udf(lambda places: Vectors.sparse(size, places, [1.0] * len(places)), VectorUDT())
    listed = cut_lineage(_with_traits(texts, categories, known))
    return listed.select("fold", *categories, vector("traits").alias("features"))


def _fit(rows: DataFrame, category: str, size: int) -> tuple[np.ndarray, float]:
    """Weights and intercept; without rows of both kinds, the constant share of the category."""
    share = rows.agg(F.avg(category)).first()[0]
    if share is None or share in (0.0, 1.0):
        return np.zeros(size), -40.0 if not share else 40.0
    model = LogisticRegression(
        featuresCol="features", labelCol=category, regParam=1e-3, maxIter=30, standardization=False
    ).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)


def _with_probability(rows: DataFrame, fitted: dict[int, tuple[np.ndarray, float]], at: int) -> DataFrame:
    """Write each row's probability, by the model of its own fold, at position ``at``."""

    def extend(fold: int, features: SparseVector) -> SparseVector:
        weights, intercept = fitted[fold]
        chance = 1 / (1 + np.exp(-(features.dot(weights) + intercept)))
        return Vectors.sparse(features.size, [*features.indices, at], [*features.values, chance])

    return rows.withColumn("features", F.udf(extend, VectorUDT())("fold", "features"))


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> ToxicityModel:
    """Fit one model per category, in order; ``labels`` has ``doc_id`` and a 0/1 column per category."""
    labelled = _labelled_texts(docs, labels, categories)
    known = _telling_traits(_with_traits(labelled, categories), categories)
    if not len(known):
        known = np.zeros(1, dtype=np.uint64)
    rows = cut_lineage(_vectors(labelled, known, categories))
    links, size = [], len(known) + len(categories)
    for k, category in enumerate(categories):
        weights, intercept = _fit(rows, category, size)
        links.append(ChainLink(category, weights[: len(known) + k], intercept))
        if k + 1 < len(categories):
            unseen = {f: _fit(rows.where(F.col("fold") != f), category, size) for f in range(FOLDS)}
            rows = cut_lineage(_with_probability(rows, unseen, len(known) + k))
    return ToxicityModel(known, links)


def _scorer(model: ToxicityModel, returned: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size, wanted = len(model.traits), _filter_of(model.traits)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, content, bounds in text_chunks(batch.column("text")):
                text, traits = _traits(content, bounds, wanted)
                hits, places = _places(model.traits, traits)
                text = text[hits]
                chances: list[np.ndarray] = []
                for link in model.links:
                    total = np.bincount(text, weights=link.weights[:size][places], minlength=end - row) + link.intercept
                    total += sum(w * p for w, p in zip(link.weights[size:], chances))
                    chances.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(row, end - row) for name in returned), *map(pa.array, chances)],
                    names=[*returned, *(f"p{k}" for k in range(len(chances)))],
                )

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, carried: list[str]) -> DataFrame:
    """Give every whole text a probability per category.

    Returns one row per input row: a struct ``row`` with the ``carried`` columns
    and a struct ``probability`` with a field per category.  Null and empty texts
    have no traits and get the probability that the intercept gives.  A carried text
    makes the way through Python once, as the text that is scored.
    """
    others = F.struct(F.lit(0).alias("text"), *(c for c in carried if c != "text"))
    rows = docs.select(others.alias("others"), "text")
    row = F.struct(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in carried)).alias("row")
    returned = rows.schema.fields if "text" in carried else rows.schema.fields[:1]
    outputs = [T.StructField(f"p{k}", T.DoubleType()) for k in range(len(model.links))]
    scored = rows.mapInArrow(_scorer(model, [x.name for x in returned]), T.StructType([*returned, *outputs]))
    names = [F.col(f"p{k}").alias(link.category) for k, link in enumerate(model.links)]
    return scored.select(row, F.struct(*names).alias("probability"))


CATEGORIES = ["quality", "toxic"]


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``.

    The chain predicts ``quality`` first and ``toxic`` with its help.  Returns
    ``doc_id``, ``quality_probability``, ``toxic_probability`` and ``toxic``.
    """
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, train_chain(docs, labels, CATEGORIES), ["doc_id"])
    return scored.select(
        "row.*",
        F.col("probability.quality").alias("quality_probability"),
        F.col("probability.toxic").alias("toxic_probability"),
        (F.col("probability.toxic") >= MIN_PROBABILITY).alias("toxic"),
    )


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the chain, trained on the rows of ``labels`` still here, finds toxic."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = score_toxicity(docs, train_chain(docs, labels, CATEGORIES), docs.columns)
    return scored.where(F.col("probability.toxic") < MIN_PROBABILITY).select("row.*")
