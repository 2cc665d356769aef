"""Corpus tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one corpus table, a Parquet file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_width(spark: SparkSession) -> int:
    """Partitions of a shuffle, as the cluster is set up for its data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
