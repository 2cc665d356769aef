"""Passengers that two cities or two months have in common, from sketches that intersect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import month_start, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.functions.sql import sql_canonical_city, sql_day
from ridelens.session import work_dir
from ridelens.sources.tables import Tables, broadcast_if_bounded, tables_job

# log2 of the passengers a sketch keeps. Up to 2^14 passengers a city or month the counts are exact.
SKETCH_LG_K = 14


@tables_job
def passenger_sketches(tables: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One sketch of passengers per known city and calendar month, to be stored and combined as needed."""
    months = tables.calendar.select(month_start(parse_day("date")).alias("month")).dropna().distinct()
    cities = tables.city.select("city_id").dropna().distinct()
    return (tables.trips.filter("passenger_id IS NOT NULL")
            .select(normalize_city_id("city_id").alias("city_id"), month_start(parse_day("date")).alias("month"), "passenger_id")
            .join(broadcast_if_bounded(cities), "city_id").join(broadcast_if_bounded(months), "month")
            .groupBy("city_id", "month").agg(F.theta_sketch_agg("passenger_id", lg_k).alias("sketch")))


def shared_between(sketches: DataFrame, kind: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Passengers shared by every two values of `kind` (`city_id` or `month`), from stored sketches.

    `error` is the standard error: the square root of shared x larger / 2^lg_k passengers, and 0 while the
    larger side fits its sketch. Pairs are as many as the cities or months allow, whatever the traffic.
    """
    merged = sketches.groupBy(F.col(kind).cast("string").alias("name")).agg(F.theta_union_agg("sketch", lg_k).alias("sketch"))
    merged = merged.withColumn("size", F.theta_sketch_estimate("sketch"))
    one, other = (merged.select(*[F.col(c).alias(f"{side}_{c}") for c in merged.columns]) for side in ("one", "other"))
    shared, larger = F.col("passengers"), F.greatest("one_size", "other_size")
    error = F.when(larger > 2 ** lg_k, F.sqrt(shared * larger / 2 ** lg_k)).otherwise(0.0)
    return (one.join(broadcast_if_bounded(other), F.col("one_name") < F.col("other_name"))
            .withColumn("passengers", F.theta_sketch_estimate(F.theta_intersection("one_sketch", "other_sketch")))
            .select(F.lit(kind).alias("kind"), F.col("one_name").alias("one"), F.col("other_name").alias("other"),
                    "passengers", error.alias("error")))


@tables_job
def shared_passengers(tables: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Passengers shared by every two cities and every two months, with the standard error; trips are read once."""
    work_dir(tables.spark)
    sketches = passenger_sketches(tables, lg_k).checkpoint()
    return shared_between(sketches, "city_id", lg_k).unionByName(shared_between(sketches, "month", lg_k))


# Exact counts, which the sketches return while they hold all passengers.
SHARED_PASSENGERS_EXACT = f"""
WITH t AS (SELECT DISTINCT {sql_canonical_city()} AS city_id, date_trunc('month', {sql_day('date')})::DATE AS month, passenger_id
           FROM fact_trips WHERE passenger_id IS NOT NULL),
r AS (SELECT * FROM t WHERE city_id IN (SELECT city_id FROM dim_city)
      AND month IN (SELECT date_trunc('month', {sql_day('date')})::DATE FROM dim_date)),
a AS (SELECT DISTINCT 'city_id' AS kind, city_id AS name, passenger_id FROM r
      UNION ALL SELECT DISTINCT 'month', month::VARCHAR, passenger_id FROM r),
n AS (SELECT DISTINCT kind, name FROM a),
c AS (SELECT a.kind, a.name AS one, b.name AS other, count(*) AS passengers
      FROM a JOIN a b ON a.kind = b.kind AND a.passenger_id = b.passenger_id AND a.name < b.name GROUP BY ALL)
SELECT n.kind, n.name AS one, m.name AS other, coalesce(passengers, 0) AS passengers
FROM n JOIN n m ON n.kind = m.kind AND n.name < m.name
LEFT JOIN c ON c.kind = n.kind AND c.one = n.name AND c.other = m.name
"""
