"""Documents that hold benchmark items, also with other numbers, names or units.

Numbers, units and names become typed placeholders, so a question that was only
given new values keeps its template.  Windows of five template words are joined by
hash.  Where a window matches, the values behind its placeholders must fit too: one
value of the item stands for one value of the document throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.broadcasts import broadcast_if_few
from cardlens.session import cut_lineage

WINDOW_WORDS = 5
# A copy in which one number or name, or this share of them, was changed needs no consistent counterparts.
FEW_CHANGED = 0.1
MIN_SHARE = 0.75
BROADCAST_WINDOWS = 2_000_000
BROADCAST_DOCS = 1_000_000

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = (
    "mm cm m km inch inches feet miles g kg lb pounds ml l litres liters gallons "
    "s seconds min minutes h hours days weeks months years percent cents dollars euros"
).split()

# A capitalised word is a name unless it may begin a sentence; the mark is no word character elsewhere.
_NAME_MARK = "_"
_MID_SENTENCE_CAPITAL = r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})"
_BETWEEN_WORDS = r"[^\p{L}\p{N}_]+"


def _words(text: F.Column) -> F.Column:
    """Words as written, names marked."""
    plain = F.translate(F.coalesce(text, F.lit("")), _NAME_MARK, " ")
    return F.filter(F.split(F.regexp_replace(plain, _MID_SENTENCE_CAPITAL, _NAME_MARK), _BETWEEN_WORDS), lambda w: w != "")


def _placeholder(word: F.Column) -> F.Column:
    """The template's word for a written one."""
    first = F.substring(word, 1, 1)
    return (
        F.when(first == _NAME_MARK, NAME)
        .when(first.between("0", "9"), NUMBER)
        .when(F.lower(word).isin(UNITS), UNIT)
        .otherwise(F.lower(word))
    )


def _windows(rows: DataFrame, id_col: str) -> DataFrame:
    """Hash and place of every window of template words."""
    template = rows.select(id_col, F.transform(_words(F.col("text")), _placeholder).alias("words"))
    last = F.size("words") - WINDOW_WORDS
    places = F.when(last >= 0, F.sequence(F.lit(0), last))
    hashed = F.transform(places, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW_WORDS))))
    return template.select(id_col, F.posexplode(hashed).alias("place", "window"))


def _values(rows: DataFrame, id_col: str) -> DataFrame:
    """Written values behind the placeholders, with their places."""
    words = rows.select(id_col, F.posexplode(_words(F.col("text"))).alias("at", "value"))
    return words.where(_placeholder(F.col("value")).isin(NUMBER, NAME))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    An item is held if at least 0.75 of its distinct template windows stand in the
    document with fitting values: all as in the item but for one or a few, or each number
    and name with one counterpart throughout.  Returns ``doc_id``, ``item_id``, ``matched`` and
    ``windows`` (distinct windows of the item, found and in all), ``share``, and
    ``changed_values`` (whether some number or name differs).  Null and empty texts
    and items of fewer than five words hold and match nothing; so do rows without
    an id.  A window of placeholders alone says nothing and is left out.  Repeated
    rows count once.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", "text")
    blank = [F.xxhash64(*(F.lit(x) for x in combination)) for combination in _placeholder_runs()]
    wanted = cut_lineage(
        _windows(items, "item_id").where(~F.col("window").isin(*blank)).withColumnRenamed("place", "item_place").distinct()
    )
    totals = wanted.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))

    distinct_windows = broadcast_if_few(cut_lineage(wanted.select("window").distinct()), BROADCAST_WINDOWS)
    met = cut_lineage(_windows(docs, "doc_id").join(distinct_windows, "window", "left_semi"))
    matches = met.join(wanted, "window").withColumn("shift", F.col("place") - F.col("item_place"))

    suspects = broadcast_if_few(cut_lineage(met.select("doc_id").distinct()), BROADCAST_DOCS)
    theirs = _values(docs.join(suspects, "doc_id", "left_semi"), "doc_id").distinct()
    ours = _values(items, "item_id").distinct()
    alignments = matches.select("doc_id", "item_id", "shift").distinct()
    aligned = (
        alignments.join(ours.withColumnRenamed("value", "ours"), "item_id")
        .withColumn("at", F.col("at") + F.col("shift"))
        .join(theirs.withColumnRenamed("value", "theirs"), ["doc_id", "at"])
    )
    one_alignment = ["doc_id", "item_id", "shift"]
    mapped = aligned.groupBy(*one_alignment, "ours").agg(
        F.min("theirs").alias("low"),
        F.max("theirs").alias("high"),
        F.count("*").alias("places"),
        F.count_if(F.col("theirs") != F.col("ours")).alias("others"),
    )
    few = F.sum("others") <= F.greatest(F.lit(1), F.sum("places") * FEW_CHANGED)
    fitting = mapped.groupBy(*one_alignment).agg(
        (F.bool_and(F.col("low") == F.col("high")) | few).alias("consistent"), (F.sum("others") > 0).alias("changed")
    )
    return (
        matches.join(fitting, one_alignment, "left")
        .where(F.coalesce("consistent", F.lit(True)))
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("window").alias("matched"), F.bool_or(F.coalesce("changed", F.lit(False))).alias("changed_values"))
        .join(totals, "item_id")
        .withColumn("share", F.col("matched") / F.col("windows"))
        .where(F.col("share") >= MIN_SHARE)
        .select("doc_id", "item_id", "matched", "windows", "share", "changed_values")
    )


def _placeholder_runs() -> list[tuple[str, ...]]:
    runs: list[tuple[str, ...]] = [()]
    for _ in range(WINDOW_WORDS):
        runs = [(*run, kind) for run in runs for kind in (NUMBER, UNIT, NAME)]
    return runs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which rows of ``documents`` hold which items of ``benchmark``."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_benchmark_items(docs, benchmark)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    dropped = broadcast_if_few(cut_lineage(found.select("doc_id").distinct()), BROADCAST_DOCS)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
