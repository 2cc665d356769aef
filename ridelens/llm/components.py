"""Connected components of links between documents, without gathering the links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    links: `a`, `b`, in any direction and repeated at will. Large-star and small-star steps hang every
    id below ever smaller neighbours until all hang directly below the smallest one. Minimums are
    combined before the shuffle and joined back, so an id with very many links is no single group.
    Returns id, component_id; ids without links are missing.
    """
    work_dir(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        down = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        down = (
            down.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct().checkpoint()
        )
        now = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return down.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                down.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        state = now
