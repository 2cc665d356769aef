"""Turn the raw documents into a sharded training corpus.

Each stage reads what the one before it wrote, so a run that names its folder can go on after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.llm.decontamination import drop_contaminated
from ridelens.llm.mixing import take_mix
from ridelens.llm.ngram_join import keep_one_of_each_group
from ridelens.llm.quality import keep_quality
from ridelens.llm.sharding import assign_shards
from ridelens.llm.tables import read_table
from ridelens.session import work_dir
from ridelens.sources.tables import read_parquet_if_present

SHARDS = 16


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    return keep_quality(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target sizes."""
    return take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard they belong to, now and once a shard is added."""
    return assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again.

    Without `out` every run writes to a new folder. A run with the `out` of a stopped one takes over the
    stages that it finished; each leaves a mark once its result is complete.
    """
    out = out or f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        if read_parquet_if_present(spark, f"{out}/finished/{name}", "id long").isEmpty():
            stage(spark, docs, folder).write.mode("overwrite").parquet(f"{out}/{name}")
            spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{out}/finished/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
