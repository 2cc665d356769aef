"""Sketch-based and heavy-hitter reports over trips.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches, as
exposed by ``hll_sketch_agg``), quantiles use Spark's Greenwald-Khanna
``percentile_approx``; both aggregate partially on every task, so a hot city
costs one small sketch per task, and the sketches merge after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import month_start, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.plans.common import MONEY, with_city_name
from ridelens.session import work_dir
from ridelens.sources.tables import Tables, broadcast_if_bounded, tables_job

# log2 of the sketch's register count: 2^14 registers give a relative
# standard error near 0.8%, and the sketch stays exact for small counts.
HLL_LG_K = 14

# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


@tables_job
def approx_distinct_passengers(tables: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct passengers per normalised city id and month."""
    day = parse_day("date")
    return (tables.trips.filter(F.col("passenger_id").isNotNull() & day.isNotNull())
            .groupBy(normalize_city_id("city_id").alias("city_id"), month_start(day).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", lg_k)).alias("passengers"))
            .orderBy("city_id", "month"))


@tables_job
def approx_fare_quantiles(tables: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th-percentile fare per city, with the exact fare count."""
    fares = with_city_name(
        tables.trips.select("city_id", "fare_amount").filter(F.col("fare_amount").isNotNull()),
        tables)
    q = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    return (fares.groupBy("city_name")
            .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
            .select("city_name", "fares",
                    F.col("_q")[0].cast("decimal(12,2)").alias("median_fare"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p95_fare"))
            .orderBy("city_name"))


@tables_job
def fare_quantiles_by_month(tables: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th-percentile fare per city name and calendar month.

    All fares count, refunds and extreme ones included; trips without a readable date or a known
    city do not.
    """
    month = month_start(parse_day("date"))
    fares = with_city_name(
        tables.trips.select("city_id", month.alias("month"), "fare_amount").dropna(subset=["month", "fare_amount"]),
        tables)
    q = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    return (fares.groupBy("city_name", "month")
            .agg(F.count(F.lit(1)).alias("fares"), q.alias("_q"))
            .select("city_name", "month", "fares",
                    F.col("_q")[0].cast("decimal(12,2)").alias("median_fare"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p95_fare")))


def _passenger_counts(trips: DataFrame) -> DataFrame:
    return (trips.filter(F.col("passenger_id").isNotNull())
            .groupBy(normalize_city_id("city_id").alias("city_id"), "passenger_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare")))


@tables_job
def approx_frequent_passengers(tables: Tables, support: float = 0.001) -> DataFrame:
    """Passengers with at least ``support`` of their city's trips, with exact counts.

    Counts per (city, passenger) are partially aggregated, so a passenger with
    a huge share of trips collapses to one row per task before the shuffle.
    City totals are a second aggregation of one column, checkpointed and
    broadcast while few, so the counts, which grow with traffic, never meet on
    their city. The result is exact, which meets any approximate bound.
    """
    counts = _passenger_counts(tables.trips)
    totals = (tables.trips.filter(F.col("passenger_id").isNotNull())
              .groupBy(normalize_city_id("city_id").alias("city_id")).agg(F.count(F.lit(1)).alias("_n")))
    work_dir(tables.spark)
    return (counts.join(broadcast_if_bounded(totals.checkpoint()), "city_id")
            .filter(F.col("trips") >= F.lit(support) * F.col("_n"))
            .select("city_id", "passenger_id", "trips")
            .orderBy("city_id", F.col("trips").desc(), "passenger_id"))


@tables_job
def top_passengers_per_city(tables: Tables, n: int = 5) -> DataFrame:
    """The ``n`` passengers with the most distinct trip records in each city.

    Ties go to the smaller passenger id. The rank filter lets Spark keep only
    the top ``n`` per city on each task before the shuffle.
    """
    counts = _passenger_counts(tables.trips.distinct())
    w = Window.partitionBy("city_id").orderBy(F.col("trips").desc(), F.col("passenger_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("city_id", "rank", "passenger_id", "trips", F.col("fare").cast(MONEY).alias("fare"))
            .orderBy("city_id", "rank"))


# SQL statements of the exact reports above, over the raw trips.

_SQL_PASSENGER_TRIPS = """
  SELECT upper(regexp_replace(city_id, '^\\s+|\\s+$', '', 'g')) AS city_id, passenger_id,
         count(*) AS trips, sum(fare_amount) AS fare
  FROM {source} WHERE passenger_id IS NOT NULL GROUP BY 1, 2"""

APPROX_FREQUENT_PASSENGERS_SQL = f"""
WITH counts AS ({_SQL_PASSENGER_TRIPS.format(source='fact_trips')})
SELECT city_id, passenger_id, trips FROM counts
QUALIFY trips >= 0.001 * sum(trips) OVER (PARTITION BY city_id)
ORDER BY city_id, trips DESC, passenger_id
"""

TOP_PASSENGERS_PER_CITY_SQL = f"""
WITH counts AS ({_SQL_PASSENGER_TRIPS.format(source='(SELECT DISTINCT * FROM fact_trips)')})
SELECT city_id, CAST(row_number() OVER (PARTITION BY city_id ORDER BY trips DESC, passenger_id)
                     AS INTEGER) AS rank,
       passenger_id, trips, CAST(fare AS DECIMAL(38,2)) AS fare
FROM counts QUALIFY rank <= 5 ORDER BY city_id, rank
"""
