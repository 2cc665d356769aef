"""Mistyped city ids and the known id that each of them stands for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.keys import normalize_city_id
from ridelens.functions.sql import sql_canonical_city
from ridelens.sources.tables import RAW_SCHEMAS, Tables, broadcast_if_bounded, tables_job

TABLES_WITH_CITIES = [name for name, schema in RAW_SCHEMAS.items() if "city_id" in schema.fieldNames() and name != "dim_city"]


def _with_one_left_out(text: Column) -> Column:
    """The text itself and each text that lacks one of its characters; two texts an edit apart share one."""
    each = F.transform(F.sequence(F.lit(1), F.length(text)),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.when(F.length(text) > 0, F.concat(F.array(text), each)).otherwise(F.array(text)))


def match_city_ids(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Add to each `city_id` of `unknown` the `candidates` of `known` that are one edit away.

    Ids meet by what is left of them without one character, so no id is compared with all others. An id
    longer than every known one by two or more has no candidate and is not taken apart.
    """
    ids = known.select("city_id").dropna().distinct()
    longest = ids.agg(F.max(F.length("city_id"))).scalar()
    left = unknown.select("city_id").distinct().filter(F.length("city_id") <= longest + 1)
    left = left.select("city_id", F.explode(_with_one_left_out(F.col("city_id"))).alias("rest"))
    right = ids.select(F.col("city_id").alias("candidate"), F.explode(_with_one_left_out(F.col("city_id"))).alias("rest"))
    near = (left.join(broadcast_if_bounded(right), "rest").filter(F.levenshtein("city_id", "candidate") == 1)
            .groupBy("city_id").agg(F.sort_array(F.collect_set("candidate")).alias("candidates")))
    return unknown.join(near, "city_id", "left").withColumn("candidates", F.coalesce("candidates", F.array().cast("array<string>")))


@tables_job
def repair_city_ids(tables: Tables) -> DataFrame:
    """City ids that no city has, per table, with the id to put in their place.

    Ids are compared trimmed and upper-cased. One id an edit away repairs a row; several leave it
    `ambiguous`, none `unknown`.
    """
    used = reduce(DataFrame.unionByName, [
        tables.raw(name).groupBy(normalize_city_id("city_id").alias("city_id")).agg(F.count("*").alias("rows"))
        .withColumn("table_name", F.lit(name)) for name in TABLES_WITH_CITIES])
    unknown = used.filter("city_id IS NOT NULL").join(broadcast_if_bounded(tables.city.select("city_id")), "city_id", "left_anti")
    found = F.size("candidates")
    status = F.when(found == 1, "repaired").when(found > 1, "ambiguous").otherwise("unknown")
    return match_city_ids(unknown, tables.city).select(
        "table_name", "city_id", "rows", status.alias("status"), F.when(found == 1, F.col("candidates")[0]).alias("repaired_id"), "candidates")


REPAIR_CITY_IDS_SQL = "WITH u AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {sql_canonical_city()} AS city_id, count(*) AS n FROM {name} GROUP BY ALL"
    for name in TABLES_WITH_CITIES) + """),
c AS (SELECT u.*, (SELECT coalesce(list(DISTINCT d.city_id ORDER BY d.city_id), []) FROM dim_city d
                   WHERE levenshtein(d.city_id, u.city_id) = 1) AS candidates
      FROM u WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM dim_city WHERE city_id IS NOT NULL))
SELECT table_name, city_id, n AS rows,
       CASE len(candidates) WHEN 0 THEN 'unknown' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS status,
       CASE WHEN len(candidates) = 1 THEN candidates[1] END AS repaired_id, candidates
FROM c
"""
