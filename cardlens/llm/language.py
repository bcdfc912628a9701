"""Language identification by prediction with partial matching (PPM) over bytes.

Each language has a tree of contexts: how often every symbol followed the one or
two symbols before it.  A symbol not seen in a context costs an escape and is
looked up in the next shorter one.  Once the counts are frozen, the cost of a
symbol depends on itself and its context alone, so a language becomes one table of
exact code lengths, and a text belongs to the language that encodes it shortest.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.llm.word_hashes import text_chunks

# 26 letters regardless of case, white space, digits, other ASCII, one filler, and
# every non-ASCII byte but those that never start or continue UTF-8 sequences.
SYMBOLS = 128
UNDETERMINED = "und"
FOLDS = 4
HELD_OUT_FOLD = 2
# Least probability of a language among the learned ones for a document to count as written in it.
MIN_SCORE = 0.5


def _symbol_of_byte() -> np.ndarray:
    symbols = np.full(256, 29, dtype=np.int32)
    symbols[ord("a") : ord("z") + 1] = symbols[ord("A") : ord("Z") + 1] = np.arange(26)
    symbols[[0x20, *range(0x09, 0x0E)]] = 26
    symbols[ord("0") : ord("9") + 1] = 27
    symbols[0x80:] = np.minimum(np.arange(0x80, 0x100) - 0x80 + 30, SYMBOLS - 1)
    return symbols


_SYMBOL = _symbol_of_byte()
_SPACE = 26


def _grams(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per byte: its symbol and the two before it; a text starts after white space."""
    symbols = _SYMBOL[content]
    before = np.concatenate([[_SPACE], symbols[:-1]]).astype(np.int32)
    earlier = np.concatenate([[_SPACE, _SPACE], symbols[:-2]]).astype(np.int32)[: len(symbols)]
    starts = bounds[:-1][np.diff(bounds) > 0]
    before[starts] = earlier[starts] = _SPACE
    seconds = starts + 1
    earlier[seconds[seconds < len(symbols)]] = _SPACE
    return (earlier * SYMBOLS + before) * SYMBOLS + symbols


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = pd.factorize(batch.column("lang").to_pandas())
        for row, end, content, bounds in text_chunks(batch.column("text")):
            language = np.repeat(languages[0][row:end], np.diff(bounds)).astype(np.int64)
            keys, counts = np.unique(language * SYMBOLS**3 + _grams(content, bounds), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(languages[1][keys // SYMBOLS**3], type=pa.string()),
                    pa.array((keys % SYMBOLS**3).astype(np.int32)),
                    pa.array(counts),
                ],
                names=["lang", "gram", "n"],
            )


def code_lengths(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits that one language's counts need for each symbol after each two-symbol context."""
    seen = np.zeros(SYMBOLS**3)
    seen[grams] = counts
    seen = seen.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for table in (seen.sum(axis=(0, 1)), seen.sum(axis=0), seen):
        kinds = (table > 0).sum(axis=-1, keepdims=True)
        total = np.maximum(table.sum(axis=-1, keepdims=True) + kinds, 1)
        escape = np.where(kinds > 0, kinds / total, 1.0)
        chance = np.where(table > 0, table / total, escape * chance)
    return -np.log2(chance).reshape(-1).astype(np.float32)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Count all texts of ``labelled`` (``text``, ``lang``); return languages and their code lengths.

    The counts that reach the driver are bounded by symbols cubed per language.
    """
    counted = (
        labelled.where("text is not null and lang is not null")
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    tables = {lang: code_lengths(rows["gram"], rows["n"]) for lang, rows in counted.groupby("lang")}
    languages = sorted(tables)
    return languages, np.stack([tables[x] for x in languages], axis=1) if tables else np.zeros((SYMBOLS**3, 0))


def _scorer(
    languages: list[str], lengths, returned: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(name) for name in returned]
            for row, end, content, bounds in text_chunks(batch.column("text")):
                bits = np.zeros((end - row, len(languages)))
                filled = np.diff(bounds) > 0
                if filled.any():
                    each = lengths.value[_grams(content, bounds)]
                    bits[filled] = np.add.reduceat(each, bounds[:-1][filled], axis=0, dtype=np.float64)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(row, end - row) for x in kept), pa.array(np.array(languages)[best]), pa.array(share)],
                    names=[*returned, "lang_pred", "score"],
                )

    return score


def _predicted(docs: DataFrame, carried: list[str], model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The ``carried`` columns of every row in one struct ``row``, with ``lang_pred`` and ``score``.

    A carried text makes the way through Python once, as the text that is scored.
    """
    languages, lengths = model
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    others = F.struct(F.lit(0).alias("text"), *(c for c in carried if c != "text"))
    rows = docs.select(others.alias("others"), known.alias("has_letter"), "text")
    row = F.struct(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in carried)).alias("row")
    if not languages:
        return rows.select(row, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(lengths)
    returned = rows.schema.fields if "text" in carried else rows.schema.fields[:2]
    schema = T.StructType([*returned, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scorer(languages, shared, [x.name for x in returned]), schema).select(
        row,
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
    )


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``id_col``, ``lang_pred`` and ``score`` (the
    probability of that language among the learned ones, all equally likely
    beforehand).  A null text, a text without a letter, and any text when nothing
    was learned, is ``und`` with score 0.  Ties go to the first language by name.
    """
    return _predicted(docs, [id_col], model).select("row.*", "lang_pred", "score")


def held_out(id_col: str = "doc_id") -> F.Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from the three quarters not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    predicted = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_known_language(
    spark: SparkSession,
    docs: DataFrame,
    base_dir: str,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the documents in one of the wanted ``languages`` (None: any that ``docs`` names).

    A document goes if its language can't be told: it has no letter, or the language that
    fits best has a probability under ``min_score``.
    """
    predicted = _predicted(docs, docs.columns, learn_languages(docs))
    wanted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    if languages is not None:
        wanted &= F.col("lang_pred").isin(*languages)
    return predicted.where(wanted).select("row.*")
