"""Allow and block rules for urls, found by one sorted sweep over urls and rules.

Hosts are written label by label from the right, so a host and its subdomains
share a prefix, and a rule covers one interval of the sorted keys.  Intervals are
nested or apart.  Sweeping the keys in order, a rule is pushed where its interval
starts and popped where it ends; the rule on top decides the urls in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ends a host label; neither hosts nor paths can hold it.
LABEL_END = "#"
# Sorts behind every character that a url may hold, and so behind all keys with a prefix.
LAST = "\U0010ffff"
ALLOW, BLOCK = "allow", "block"

RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def _ascii_lower(text: F.Column) -> F.Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: F.Column) -> F.Column:
    """What stands between the first ``://`` and the path, query or fragment; empty without one."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path_of(url: F.Column) -> F.Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: F.Column) -> F.Column:
    return F.transform(F.reverse(F.split(host, r"\.")), lambda label: F.concat(label, F.lit(LABEL_END)))


def _top_of_stack(rules: DataFrame) -> DataFrame:
    """The rule on top of the stack from each start and end of a rule's interval onwards.

    A popped rule uncovers the latest one pushed at the depth that is left.
    """
    # One verdict per place: block wins where rules contradict each other.
    unique = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    key = F.concat(F.array_join(_labels(F.col("host")), ""), F.col("path"))
    named = F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict")
    rule = unique.select(key.alias("key"), named.alias("top"))
    pushes = rule.select(F.col("key").alias("at"), F.lit(1).alias("step"), "top")
    pops = rule.select(F.concat("key", F.lit(LAST)).alias("at"), F.lit(-1).alias("step"), F.lit(None).cast(rule.schema["top"].dataType).alias("top"))
    depths = pushes.unionByName(pops).withColumn("depth", F.sum("step").over(Window.orderBy("at")))
    uncovered = F.last("top", ignorenulls=True).over(Window.partitionBy("depth").orderBy("at"))
    return depths.select("at", F.when(F.col("depth") > 0, uncovered).alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Give every url the verdict of the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's.  Returns one row per input
    row: ``id_col``, ``host``, ``path``, ``rule`` (host and path of the rule, or
    null) and ``verdict`` (``default`` where no rule fits).  Null urls and those
    without ``://`` have an empty host and path, and no rule.

    Each distinct address is judged once, at every level of its host.  The addresses
    are dealt evenly into shares that are swept side by side, each with a copy of
    the rules' boundaries, so neither a busy host nor a broad rule fills one task.
    """
    spark = pages.sparkSession
    rows = pages.select(id_col, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    address = rows.select("host", "path").distinct().withColumn("labels", _labels(F.col("host")))
    levels = F.explode(F.sequence(F.lit(1), F.size("labels")))
    places = address.select("host", "path", "labels", levels.alias("level")).select(
        F.pmod(F.xxhash64("host", "path"), F.lit(shares)).cast("int").alias("share"),
        F.concat(F.array_join(F.slice("labels", 1, F.col("level")), ""), "path").alias("at"),
        F.struct("host", "path").alias("address"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("top"),
    )
    boundaries = _top_of_stack(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        "at",
        F.lit(None).cast(places.schema["address"].dataType).alias("address"),
        F.coalesce("top", F.struct(F.lit(0).alias("length"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))).alias("top"),
    )
    # At equal keys the boundary comes first: a rule also covers its own key.
    sweep = Window.partitionBy("share").orderBy("at", F.col("address").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    judged = (
        places.unionByName(boundaries)
        .withColumn("top", F.last("top", ignorenulls=True).over(sweep))
        .where("address is not null and top.rule is not null")
        .groupBy("address.host", "address.path")
        .agg(F.max("top").alias("top"))
    )
    return rows.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every url of ``pages`` by the crawl's rules; see :func:`judge_urls`."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
