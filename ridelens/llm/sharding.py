"""Spread documents over weighted shards so that adding a shard moves few of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.tables import read_table, shuffle_width


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard (from 0) that wins the weighted rendezvous for a key.

    Every shard draws an exponential variate from a hash of the key and its own number, with its
    weight as the rate; the smallest draw wins. A shard wins in proportion to its weight, and a
    further shard only takes keys into itself. Equal keys share a shard; null is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.ln(uniform) / weight).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Add `shard` and `grown_shard`, the shard once another of mean weight joins.

    A projection: no row moves. Existing columns of these names are replaced.
    """
    grown = [*weights, sum(weights) / len(weights)]
    return docs.withColumns(
        {"shard": rendezvous_shard(F.col(key), weights), "grown_shard": rendezvous_shard(F.col(key), grown)}
    )


def number_slots(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add `slot`, the place of each row in its shard: 0, 1, 2, ... in the order of the hashed key.

    Each shard is cut into ranges of the hash, so that no task sorts a whole shard; a range starts
    where the ranges before it end. Rows that share a key get neighbouring slots.
    """
    spark = rows.sparkSession
    bits = max(4, (4 * shuffle_width(spark)).bit_length())
    order = F.xxhash64(F.lit("slot"), F.col(key))
    rows = rows.withColumns({"_order": order, "_range": F.shiftrightunsigned(order, 64 - bits)})
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_range")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy("shard", "_range").orderBy("_order", key)
    return (
        rows.withColumn("_place", F.row_number().over(within))
        .join(starts, ["shard", "_range"])
        .withColumn("slot", F.col("_start") + F.col("_place") - 1)
        .drop("_order", "_range", "_place", "_start")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place every document in one of equally weighted shards, with its size and its slot there.

    A null text counts as an empty one: size 1, checksum 0. Only ids, sizes and checksums are
    shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return number_slots(assign_shards(docs, [1.0] * shards)).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
