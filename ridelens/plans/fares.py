"""Fare and revenue reports over the trip table.

Trips are the one table that grows with traffic. Every report here reads
the trip-day rollup (``Tables.trip_days``), sums and counts per city id and
day that a partial (map-side) aggregation builds from trips, so a hot city
costs one pre-aggregated row per task before the shuffle. The reports then
re-aggregate those sums by city and month, which is exact, and only then
attach the city name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import month_start, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.functions.numeric import cents, rounded_quotient, unrounded_quotient
from ridelens.operators.ranking import extreme_rows
from ridelens.functions.sql import sql_canonical_city, sql_cents, sql_day, sql_ratio
from ridelens.plans.common import MONEY, with_city_name
from ridelens.sources.tables import Tables, tables_job


@tables_job
def city_fare_trip_summary(tables: Tables) -> DataFrame:
    """Per city: trips, mean fare, fare per km and share of all trips.

    Fare per km is total fare over total distance, not a mean of per-trip
    ratios. All three figures are exact and rounded to two places. Ordered by
    share, largest first.
    """
    per_id = (tables.trip_days.groupBy("city_id")
              .agg(*[F.sum(c).alias(c) for c in ("trips", "fare", "fares", "km")]))
    per_name = (with_city_name(per_id, tables)
                .groupBy("city_name")
                .agg(F.sum("trips").alias("total_trips"), F.sum("fare").alias("fare"),
                     F.sum("fares").alias("fares"), F.sum("km").alias("km")))
    all_trips = F.sum("total_trips").over(Window.partitionBy())
    return (per_name
            .withColumn("avg_fare_per_trip",
                        rounded_quotient(cents(F.col("fare")), F.col("fares") * 100))
            .withColumn("avg_fare_per_km",
                        rounded_quotient(cents(F.col("fare")), F.col("km") * 100))
            .withColumn("percentage_contribution_to_total_trips",
                        rounded_quotient(F.col("total_trips"), all_trips, factor=100))
            .orderBy(F.col("percentage_contribution_to_total_trips").desc(), "city_name")
            .select("city_name", "total_trips", "avg_fare_per_trip", "avg_fare_per_km",
                    "percentage_contribution_to_total_trips"))


@tables_job
def fare_extreme_cities(tables: Tables) -> DataFrame:
    """Cities whose unrounded mean fare is the highest or the lowest, ties kept."""
    per_id = (tables.trip_days.groupBy("city_id")
              .agg(*[F.sum(c).alias(c) for c in ("fare", "fares", "km", "kms")]))
    means = (with_city_name(per_id, tables)
             .groupBy("city_name")
             .agg(F.sum("fare").alias("fare"), F.sum("fares").alias("fares"),
                  F.sum("km").alias("km"), F.sum("kms").alias("kms"))
             .withColumn("avg_amt", unrounded_quotient(cents(F.col("fare")), F.col("fares") * 100))
             .withColumn("avg_dist", unrounded_quotient(F.col("km"), F.col("kms"))))
    return (extreme_rows(means, "avg_amt", "fare_category",
                         "Highest Average Fare", "Lowest Average Fare")
            .select("city_name", "avg_amt", "avg_dist", "fare_category"))


def _top_revenue_months(revenue: DataFrame) -> DataFrame:
    """Months at their city's maximum revenue, with their share of the city's revenue."""
    city = Window.partitionBy("city_name")
    return (revenue
            .withColumn("_max", F.max("revenue").over(city))
            .withColumn("percentage_contribution",
                        rounded_quotient(cents(F.col("revenue")),
                                         cents(F.sum("revenue").over(city)), factor=100))
            .filter(F.col("revenue") == F.col("_max"))
            .orderBy("city_name", "highest_revenue_month")
            .select("city_name", "highest_revenue_month", "revenue", "percentage_contribution"))


@tables_job
def highest_revenue_month(tables: Tables) -> DataFrame:
    """Each city's top revenue month when trips pair with summary months by city alone.

    The report joins trips to the passenger summary on the city
    only, so every summary month of a city receives the city's whole fare
    total, once per summary row. That fan-out is computed as fare total x
    summary rows per month; trips are never multiplied. Months tie unless the
    summary repeats one.
    """
    fares = tables.trip_days.groupBy("city_id").agg(F.sum("fare").alias("fare"))
    months = (tables.summary.groupBy("city_id", parse_day("month").alias("highest_revenue_month"))
              .agg(F.count(F.lit(1)).alias("rows")))
    revenue = (with_city_name(fares.join(months, "city_id"), tables)
               .filter(F.col("city_name").isNotNull())
               .groupBy("city_name", "highest_revenue_month")
               .agg(F.sum(F.col("fare") * F.col("rows")).cast(MONEY).alias("revenue")))
    return _top_revenue_months(revenue)


@tables_job
def highest_revenue_by_trip_month(tables: Tables) -> DataFrame:
    """Each city's highest-revenue calendar month from the trips' own dates, with its share."""
    month = month_start(parse_day("date"))
    per_id = (tables.trip_days.filter(month.isNotNull())
              .groupBy("city_id", month.alias("highest_revenue_month"))
              .agg(F.sum("fare").alias("fare")))
    revenue = (with_city_name(per_id, tables)
               .filter(F.col("city_name").isNotNull())
               .groupBy("city_name", "highest_revenue_month")
               .agg(F.sum("fare").cast(MONEY).alias("revenue")))
    return _top_revenue_months(revenue)


def _monthly_revenue(tables: Tables, month) -> DataFrame:
    per_id = (tables.trip_days.groupBy("city_id", month.alias("month"))
              .agg(F.sum("fare").alias("fare")))
    return (with_city_name(per_id, tables)
            .groupBy("city_name", "month")
            .agg(F.sum("fare").cast(MONEY).alias("monthly_revenue"))
            .orderBy("city_name", "month"))


@tables_job
def monthly_revenue(tables: Tables) -> DataFrame:
    """Fare total per city and month number, years merged; unparseable dates form a NULL month."""
    return _monthly_revenue(tables, F.month(parse_day("date")))


@tables_job
def monthly_revenue_by_year(tables: Tables) -> DataFrame:
    """Fare total per city and calendar month, year kept."""
    return _monthly_revenue(tables, month_start(parse_day("date")))


# SQL statements of the reports above, over the raw tables.

_CITY_TRIPS = "fact_trips t JOIN dim_city c ON t.city_id = c.city_id"

CITY_FARE_TRIP_SUMMARY_SQL = f"""
WITH per_name AS (
  SELECT c.city_name, count(t.trip_id) AS total_trips, sum(t.fare_amount) AS fare,
         count(t.fare_amount) AS fares, sum(t.distance_travelled_km) AS km
  FROM {_CITY_TRIPS} GROUP BY c.city_name)
SELECT city_name, total_trips,
       {sql_ratio(sql_cents('fare'), 'fares * 100')} AS avg_fare_per_trip,
       {sql_ratio(sql_cents('fare'), 'km * 100')} AS avg_fare_per_km,
       {sql_ratio('total_trips', 'sum(total_trips) OVER ()', 100)}
         AS percentage_contribution_to_total_trips
FROM per_name
ORDER BY percentage_contribution_to_total_trips DESC, city_name
"""

_TOP_MONTHS = f"""
SELECT city_name, highest_revenue_month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       {sql_ratio(sql_cents('revenue'), sql_cents('sum(revenue) OVER (PARTITION BY city_name)'), 100)}
         AS percentage_contribution
FROM revenue
QUALIFY revenue = max(revenue) OVER (PARTITION BY city_name)
ORDER BY city_name, highest_revenue_month
"""

HIGHEST_REVENUE_MONTH_SQL = f"""
WITH revenue AS (
  SELECT c.city_name, {sql_day('s.month')} AS highest_revenue_month, sum(t.fare_amount) AS revenue
  FROM fact_trips t JOIN fact_passenger_summary s ON t.city_id = s.city_id
  JOIN dim_city c ON t.city_id = c.city_id
  WHERE c.city_name IS NOT NULL GROUP BY 1, 2)
{_TOP_MONTHS}
"""

HIGHEST_REVENUE_BY_TRIP_MONTH_SQL = f"""
WITH revenue AS (
  SELECT c.city_name, date_trunc('month', {sql_day('t.date')})::DATE AS highest_revenue_month,
         sum(t.fare_amount) AS revenue
  FROM {_CITY_TRIPS}
  WHERE c.city_name IS NOT NULL AND {sql_day('t.date')} IS NOT NULL GROUP BY 1, 2)
{_TOP_MONTHS}
"""

MONTHLY_REVENUE_SQL = f"""
SELECT c.city_name, CAST(month({sql_day('t.date')}) AS INTEGER) AS month,
       CAST(sum(t.fare_amount) AS DECIMAL(38,2)) AS monthly_revenue
FROM {_CITY_TRIPS} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

MONTHLY_REVENUE_BY_YEAR_SQL = f"""
SELECT c.city_name, date_trunc('month', {sql_day('t.date')})::DATE AS month,
       CAST(sum(t.fare_amount) AS DECIMAL(38,2)) AS monthly_revenue
FROM {_CITY_TRIPS} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


@tables_job
def month_close_restatement(tables: Tables, close_days: int = 7) -> DataFrame:
    """Trips and revenue per city and month when its books closed, and now with late records.

    A month closes at midnight `close_days` days after the first of the next month. Records
    delivered twice count once; the change is null for a month that closed without trips.
    """
    trips = tables.trips.distinct().select(
        normalize_city_id("city_id").alias("city_id"), month_start(parse_day("date")).alias("month"),
        "trip_id", "fare_amount", "ingested_at").filter("month IS NOT NULL")
    closes = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    in_time = F.col("ingested_at") < closes
    sums = trips.groupBy("city_id", "month").agg(
        F.count(F.when(in_time, F.col("trip_id"))).alias("trips_at_close"),
        F.count("trip_id").alias("trips_final"),
        F.sum(F.when(in_time, F.col("fare_amount"))).cast(MONEY).alias("revenue_at_close"),
        F.sum("fare_amount").cast(MONEY).alias("revenue_final"))
    moved = F.col("trips_final") - F.col("trips_at_close")
    return sums.withColumn("trips_change_pct", rounded_quotient(moved, F.col("trips_at_close"), factor=100))


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH t AS (
  SELECT {sql_canonical_city()} AS city_id, date_trunc('month', {sql_day('date')})::DATE AS month, trip_id,
         fare_amount, ingested_at
  FROM (SELECT DISTINCT * FROM fact_trips) WHERE {sql_day('date')} IS NOT NULL),
s AS (
  SELECT city_id, month,
         count(trip_id) FILTER (ingested_at < month + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS trips_at_close,
         count(trip_id) AS trips_final,
         sum(fare_amount) FILTER (ingested_at < month + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS revenue_at_close,
         sum(fare_amount) AS revenue_final
  FROM t GROUP BY ALL)
SELECT *, {sql_ratio('(trips_final - trips_at_close)', 'trips_at_close', 100)} AS trips_change_pct FROM s
"""


STUCK_METER = "99999.99"


@tables_job
def revenue_change_drivers(tables: Tables) -> DataFrame:
    """Each city's revenue change since the month before, split into trips, distance per trip and price per km.

    Trips are exchanged first, then distance, then price, so the three effects add up to the change.
    All sums are whole cents and kilometres, which keeps every effect exact until it is rounded.
    """
    usable = tables.trips.filter(f"fare_amount < {STUCK_METER} AND distance_travelled_km IS NOT NULL")
    monthly = (usable.distinct()
               .groupBy(normalize_city_id("city_id").alias("city_id"), month_start(parse_day("date")).alias("month"))
               .agg(F.count("*").alias("t"), F.sum("distance_travelled_km").alias("k"), F.sum("fare_amount").alias("fare"))
               .filter("month IS NOT NULL").select("city_id", "month", "t", "k", cents(F.col("fare")).alias("r")))
    before = monthly.select("city_id", F.add_months("month", 1).alias("month"),
                            *[F.col(c).alias(f"{c}0") for c in ("t", "k", "r")])
    t, k, r, t0, k0, r0 = (F.col(c).cast("decimal(38,0)") for c in ("t", "k", "r", "t0", "k0", "r0"))
    return monthly.join(before, ["city_id", "month"]).select(
        "city_id", "month", ((r - r0) / 100).cast(MONEY).alias("revenue_change"),
        rounded_quotient(r0 * (t - t0), t0 * 100).alias("trips_effect"),
        rounded_quotient(r0 * (k * t0 - t * k0), k0 * t0 * 100).alias("distance_effect"),
        rounded_quotient(r * k0 - r0 * k, k0 * 100).alias("price_effect"))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH m AS (SELECT {sql_canonical_city()} AS city_id, date_trunc('month', {sql_day('date')})::DATE AS month,
                  CAST(count(*) AS HUGEINT) AS t, CAST(sum(distance_travelled_km) AS HUGEINT) AS k,
                  {sql_cents('sum(fare_amount)')} AS r
           FROM (SELECT DISTINCT * FROM fact_trips)
           WHERE fare_amount < {STUCK_METER} AND distance_travelled_km IS NOT NULL AND {sql_day('date')} IS NOT NULL GROUP BY 1, 2)
SELECT n.city_id, n.month, CAST((n.r - o.r) / 100 AS DECIMAL(38,2)) AS revenue_change,
       {sql_ratio('(o.r * (n.t - o.t))', '(o.t * 100)')} AS trips_effect,
       {sql_ratio('(o.r * (n.k * o.t - n.t * o.k))', '(o.k * o.t * 100)')} AS distance_effect,
       {sql_ratio('(n.r * o.k - o.r * n.k)', '(o.k * 100)')} AS price_effect
FROM m n JOIN m o ON n.city_id = o.city_id AND n.month = o.month + INTERVAL 1 MONTH
"""
