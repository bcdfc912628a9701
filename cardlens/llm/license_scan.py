"""Licence notices in whole texts, found by votes on the diagonals of word pairs.

Each pair of neighbouring words that also stands in a notice votes for a diagonal:
its place in the text less its place in the notice.  An unchanged notice gathers
all its votes on one diagonal, one with words added or left out on diagonals next
to each other, and chance matches scatter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.session import cut_lineage

# Phrases that count wherever their words stand consecutively, with their labels.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]
# Wordings of whole notices, with the labels that they add.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("licensed under cc by 4 0", "cc-by-4.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0"),
    ("licensed under cc by sa 4 0", "cc-by-sa-4.0"),
    ("licensed under the gnu general public license version 2", "gpl-2.0"),
    ("licensed under the gnu general public license version 3", "gpl-3.0"),
    ("released under the mit license", "mit"),
    ("subject to the terms of the mozilla public license version 2 0", "mpl-2.0"),
]
# Diagonals at most this far apart are one finding; it counts from this share of the notice's pairs.
MAX_SHIFT = 2
MIN_COVERAGE = 0.8

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: F.Column) -> F.Column:
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _BETWEEN_WORDS), lambda word: word != "")


def _notice_pairs(spark: SparkSession) -> tuple[DataFrame, list[int]]:
    """Every word pair of the phrases and notices with its place, and the pairs' hashes."""
    listed = [(*x, True) for x in PHRASES] + [(*x, False) for x in NOTICES]
    words = spark.createDataFrame(listed, "wording string, label string, phrase boolean").withColumn(
        "words", F.split("wording", " ")
    )
    pairs = words.select(
        "wording", "label", "phrase", (F.size("words") - 1).alias("pairs"),
        F.posexplode(F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("a"), F.expr("slice(words, 2, size(words) - 1)").alias("b"))),
    ).select("wording", "label", "phrase", "pairs", F.col("pos").alias("place"), F.col("col.a").alias("a"), F.col("col.b").alias("b"))
    pairs = pairs.withColumn("pair", F.xxhash64("a", "b"))
    return pairs, [row[0] for row in pairs.select("pair").distinct().collect()]


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (smallest and largest start of those
    places, from 0, or null), ``base_labels`` (labels of the phrases found),
    ``labels`` (with those of the notices; both distinct, sorted, comma-joined and
    empty if there are none) and ``score`` (share of the best finding's word pairs,
    0 without one).  Null and empty texts have no words.  Repeated rows get equal results.
    """
    pairs, hashes = _notice_pairs(docs.sparkSession)
    worded = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("words")
    )
    at = F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0)))
    known = F.filter(at, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)).isin(hashes))
    found = F.transform(
        known, lambda i: F.struct(i.alias("at"), F.get("words", i).alias("a"), F.get("words", i + 1).alias("b"))
    )
    scanned = cut_lineage(worded.select("id", "text_hash", F.size("words").cast("long").alias("n_words"), found.alias("found")))

    votes = (
        scanned.select("text_hash", "n_words", F.explode("found").alias("hit"))
        .select("text_hash", "n_words", "hit.*", F.xxhash64("hit.a", "hit.b").alias("pair"))
        .join(F.broadcast(pairs), ["pair", "a", "b"])
        .groupBy("text_hash", "n_words", "wording", "label", "phrase", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    along = Window.partitionBy("text_hash", "n_words", "wording").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.lit(MAX_SHIFT), F.lit(True))
    exact = F.col("phrase") & (F.size("places") == F.col("pairs"))
    findings = (
        votes.where(~F.col("phrase") | exact)
        .withColumn("finding", F.when(F.col("phrase"), F.col("diagonal")).otherwise(F.sum(apart.cast("int")).over(along)))
        .groupBy("text_hash", "n_words", "wording", "label", "phrase", "pairs", "finding")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"), F.min("diagonal").cast("long").alias("start"))
        .withColumn("coverage", F.col("matched") / F.col("pairs"))
        .where(F.col("coverage") >= MIN_COVERAGE)
    )
    # Notices share wordings; where several fit one place, the closest one stands.
    closest = F.max("coverage").over(Window.partitionBy("text_hash", "n_words", "phrase", "start"))
    findings = findings.withColumn("closest", closest).where("coverage = closest")
    base = F.col("phrase")
    by_text = findings.groupBy("text_hash", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"),
    )
    return scanned.join(by_text, ["text_hash", "n_words"], "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence findings of every row of ``documents``; see :func:`scan_licenses`."""
    return scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
