"""Interleave sources at target weights by Pfair scheduling.

The documents of each source are packed into blocks of equal text volume.  A source
with share a of P gives its block k a release time ``floor(k * P / a)`` and a
deadline ``ceil((k + 1) * P / a)``, in slots of one block.  Serving the released
block with the earliest deadline meets every deadline, so at any moment each
source is less than one block away from its target.

The schedule repeats after P slots.  It is worked out for one period and applied to
all blocks by joins, so its cost does not depend on the number of documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Characters in a block, and slots in a period (at least four for each source).
BLOCK_CHARS = 100_000
PERIOD_SLOTS = 1000
# Default targets are proportional to this power of a source's volume, which lifts small sources.
VOLUME_POWER = 0.7
ROWS_PER_BUCKET = 2_000


def pfair_period(shares: Mapping[str, int]) -> list[tuple[str, int, int, int, int]]:
    """One period as (source, its block, slot, release, deadline), one slot after the other."""
    period, served, order = sum(shares.values()), dict.fromkeys(shares, 0), []
    for slot in range(period):
        released = []
        for source, share in shares.items():
            block = served[source]
            if block < share and block * period // share <= slot:
                released.append((-(-(block + 1) * period // share), source, block))
        deadline, source, block = min(released)
        order.append((source, block, slot, block * period // shares[source], deadline))
        served[source] += 1
    return order


def whole_shares(weights: Mapping[str, float]) -> dict[str, int]:
    """Weights as slots per period: each source has one at least, and rounding errors are spread."""
    period, total = max(PERIOD_SLOTS, 4 * len(weights)), sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in exact.items()}
    for source in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[: max(0, period - sum(shares.values()))]:
        shares[source] += 1
    return shares


def _schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> tuple[list[tuple], list[tuple]]:
    """Phases of each source, and the period that each phase repeats.

    A phase lasts whole periods, until a source runs out; the next one shares the
    slots among the sources left, at the same relative weights.
    """
    phases, periods = [], []
    left, first, start = dict(blocks), dict.fromkeys(blocks, 0), 0
    while left:
        shares = whole_shares({s: weights[s] for s in left})
        length = min(-(-left[s] // shares[s]) for s in left)
        phase = len(periods) and periods[-1][0] + 1
        periods += [(phase, *row) for row in pfair_period(shares)]
        for source, share in shares.items():
            phases.append((phase, source, first[source], first[source] + length * share, share, start, sum(shares.values())))
            first[source] += length * share
            left[source] -= length * share
        left = {s: n for s, n in left.items() if n > 0}
        start += length * sum(shares.values())
    return phases, periods


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    carried: list[str] | None = None,
) -> DataFrame:
    """Give every document its slot in a stream that mixes the sources at target weights.

    ``weights`` are relative volumes per source; sources without one weigh as much as
    the smallest given.  By default larger sources are damped by ``VOLUME_POWER``.
    Returns one row per input row: the ``carried`` columns (all by default), then
    ``mix_slot``, ``mix_release`` and ``mix_deadline`` (slots of the whole stream) and
    ``mix_block`` (block of the source).  Reading by ``mix_slot`` gives the mix.
    Input columns with these names are replaced.

    Every document has exactly one slot.  When a source runs out, the others go on at
    their relative weights.  A null source counts as the source with an empty name;
    null and empty texts take no room.  A document belongs to the block in which it
    starts, so one longer than a block leaves later slots of its source unused.

    The number of sources must be small enough for one period per source to fit the
    Spark driver; documents are numbered within hashed buckets, however large a source.
    """
    spark = docs.sparkSession
    added = ["mix_slot", "mix_release", "mix_deadline", "mix_block"]
    carried = [c for c in carried or docs.columns if c not in added]
    buckets = max(1, docs.count() // ROWS_PER_BUCKET)
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*carried).alias("row"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        order.alias("order"),
        F.pmod(order, F.lit(buckets)).alias("bucket"),
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    volumes = rows.groupBy("source", "bucket").agg(F.sum("chars").alias("chars"))
    offsets = volumes.select("source", "bucket", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset"))

    totals = {r["source"]: r["chars"] for r in volumes.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    if weights is None:
        weights = {s: max(n, 1) ** VOLUME_POWER for s, n in totals.items()}
    least = min(weights.values(), default=1.0)
    phases, periods = _schedule({s: n // block_chars + 1 for s, n in totals.items()}, {s: weights.get(s, least) for s in totals})
    phase_table = spark.createDataFrame(
        phases, "phase int, source string, first_block long, end_block long, share long, start_slot long, period long"
    )
    period_table = spark.createDataFrame(
        periods, "phase int, source string, turn long, slot long, release long, deadline long"
    )

    earlier = Window.partitionBy("source", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("chars").over(earlier), F.lit(0))
    blocks = rows.join(offsets, ["source", "bucket"]).withColumn("block", F.floor(start / block_chars))
    turn = F.col("block") - F.col("first_block")
    return (
        blocks.join(F.broadcast(phase_table), "source")
        .where("block >= first_block and block < end_block")
        .withColumn("turn", turn % F.col("share"))
        .withColumn("begun", F.col("start_slot") + F.floor((F.col("block") - F.col("first_block")) / F.col("share")) * F.col("period"))
        .join(F.broadcast(period_table), ["phase", "source", "turn"])
        .select(
            "row.*",
            (F.col("begun") + F.col("slot")).alias("mix_slot"),
            (F.col("begun") + F.col("release")).alias("mix_release"),
            (F.col("begun") + F.col("deadline")).alias("mix_deadline"),
            F.col("block").alias("mix_block"),
        )
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slots of all rows of ``documents``; returns ``doc_id``, ``source`` and the slots."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"), carried=["doc_id", "source"])


def mixed_stream(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their slots, stored in the order of the mix."""
    return mix_sources(docs).repartitionByRange("mix_slot").sortWithinPartitions("mix_slot")
