"""From raw documents to packed training sequences: the stages of the corpus pipeline in order.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.boilerplate import boilerplate_stage
from eventide.llm.mixing import mixing_stage
from eventide.llm.packing import packing_stage
from eventide.llm.quality import quality_stage
from eventide.llm.simhash import near_duplicate_stage
from eventide.session import work_dir
from eventide.sources.tables import read_table

STAGES = [
    ("quality_rules", quality_stage),
    ("line_dedup", boilerplate_stage),
    ("near_dedup", near_duplicate_stage),
    ("source_mix", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
