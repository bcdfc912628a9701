"""From raw documents to a mixed training stream, stage by stage."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardlens.llm.decontamination import without_benchmark_items
from cardlens.llm.language import with_known_language
from cardlens.llm.near_copies import without_near_copies
from cardlens.llm.source_mix import mixed_stream
from cardlens.llm.toxicity import without_toxic
from cardlens.session import configured_checkpoint_dir

# Each stage takes (spark, docs, base_dir) and works on what the one before it kept.
STAGES = [
    ("language", with_known_language),
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("source mix", mixed_stream),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's documents are stored as Parquet in a new folder under the session's
    shared checkpoint folder and read again by the next one, so that a lost executor
    costs no finished stage.
    """
    shared = configured_checkpoint_dir(spark)
    if shared is None:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    folder = f"{shared}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
