"""Tables built from trips: monthly passenger counts and the repeat-trip histogram.

A passenger is ``new`` in a city-month with exactly one trip there and
``repeat`` with two or more. Exact repeated records count once. The plan is
two skew-safe shuffles: one hashed on every column to drop repeated records
(distinct rows spread evenly), then a partially aggregated count per
(month, city, passenger), where even a passenger with a huge share of all
trips collapses to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import as_date_literal, day_type_of, month_start, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.operators.reshape import unpivot_fixed
from ridelens.functions.sql import sql_day
from ridelens.plans.common import BUCKET_LABELS
from ridelens.sources.tables import Tables, tables_job, trip_day_rollup


def passenger_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per (month, normalised city id, passenger) over distinct trip records.

    Records need a passenger and a parseable date; the filter runs before the
    de-duplication so fewer rows are shuffled.
    """
    day = parse_day("date")
    usable = trips.filter(F.col("passenger_id").isNotNull() & day.isNotNull())
    return (usable.distinct()
            .groupBy(month_start(day).alias("month"),
                     normalize_city_id("city_id").alias("city_id"), "passenger_id")
            .agg(F.count(F.lit(1)).alias("trips")))


@tables_job
def build_passenger_summary(tables: Tables) -> DataFrame:
    """New, repeat and all passengers per month and city from the trips."""
    return summarize_passengers(passenger_trip_counts(tables.trips))


def summarize_passengers(counts: DataFrame) -> DataFrame:
    """The passenger summary of trip counts per month, city and passenger."""
    return (counts.groupBy("month", "city_id")
            .agg(F.count_if(F.col("trips") == 1).alias("new_passengers"),
                 F.count_if(F.col("trips") >= 2).alias("repeat_passengers"),
                 F.count(F.lit(1)).alias("total_passengers")))


@tables_job
def build_repeat_distribution(tables: Tables) -> DataFrame:
    """Dense histogram of repeat passengers by trips taken, buckets 2 to 10-or-more.

    Nine rows per city-month with trips, empty buckets included as 0; the
    buckets add up to the month's repeat passengers.
    """
    return repeat_histogram(passenger_trip_counts(tables.trips))


def repeat_histogram(counts: DataFrame) -> DataFrame:
    """The repeat distribution of trip counts per month, city and passenger."""
    capped = F.least(F.col("trips"), F.lit(10))
    wide = counts.groupBy("month", "city_id").agg(
        *[F.count_if(capped == k).alias(f"b{k}") for k in range(2, 11)])
    return unpivot_fixed(wide, ["month", "city_id"], [f"b{k}" for k in range(2, 11)],
                         "trip_count", "repeat_passenger_count", BUCKET_LABELS)


# SQL statements of the builders above, over the raw trips.

_SQL_PASSENGER_COUNTS = f"""
counts AS (
  SELECT date_trunc('month', {sql_day('date')})::DATE AS month,
         upper(regexp_replace(city_id, '^\\s+|\\s+$', '', 'g')) AS city_id,
         passenger_id, count(*) AS trips
  FROM (SELECT DISTINCT * FROM fact_trips)
  WHERE passenger_id IS NOT NULL AND {sql_day('date')} IS NOT NULL GROUP BY 1, 2, 3)
"""

BUILD_PASSENGER_SUMMARY_SQL = f"""
WITH {_SQL_PASSENGER_COUNTS}
SELECT month, city_id, count(*) FILTER (WHERE trips = 1) AS new_passengers,
       count(*) FILTER (WHERE trips >= 2) AS repeat_passengers, count(*) AS total_passengers
FROM counts GROUP BY 1, 2 ORDER BY 1, 2
"""

BUILD_REPEAT_DISTRIBUTION_SQL = f"""
WITH {_SQL_PASSENGER_COUNTS},
keys AS (SELECT DISTINCT month, city_id FROM counts),
buckets AS (SELECT k.month, k.city_id, b.n FROM keys k CROSS JOIN range(2, 11) b(n))
SELECT b.month, b.city_id, b.n || '-Trips' AS trip_count,
       count(c.passenger_id) AS repeat_passenger_count
FROM buckets b LEFT JOIN counts c
  ON b.month = c.month AND b.city_id = c.city_id AND least(c.trips, 10) = b.n
GROUP BY b.month, b.city_id, b.n ORDER BY 1, 2, b.n
"""


@tables_job
def build_calendar(tables: Tables, start=None, end=None) -> DataFrame:
    """One row per day with its month start, English month name and day type.

    The span defaults to the first and last parseable day of the calendar
    table, so the built calendar can be checked against it or extended by
    passing ``end``. The days of the span come from one ``sequence``, bounded
    by the span's length, exploded where the span is computed.
    """
    day = parse_day("date")
    span = tables.calendar.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    if start is not None:
        span = span.withColumn("first", as_date_literal(start))
    if end is not None:
        span = span.withColumn("last", as_date_literal(end))
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return (days.select("date", month_start(F.col("date")).alias("start_of_month"),
                        F.date_format("date", "MMMM").alias("month_name"),
                        day_type_of(F.col("date")).alias("day_type"))
            .orderBy("date"))


BUILD_CALENDAR_SQL = f"""
WITH span AS (SELECT min({sql_day('date')}) AS first, max({sql_day('date')}) AS last FROM dim_date),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT d AS date, date_trunc('month', d)::DATE AS start_of_month, strftime(d, '%B') AS month_name,
       CASE WHEN isodow(d) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM days ORDER BY d
"""


@tables_job
def build_trip_day_rollup(tables: Tables) -> DataFrame:
    """Trip sums and counts per exact city id, date text, driver rating and app tag.

    The table the report run writes once and every trip report aggregates.
    """
    return trip_day_rollup(tables.trips)


BUILD_TRIP_DAY_ROLLUP_SQL = """
SELECT city_id, date, driver_rating, passenger_type, count(*) AS rows, count(trip_id) AS trips,
       sum(fare_amount) AS fare, count(fare_amount) AS fares,
       CAST(sum(distance_travelled_km) AS BIGINT) AS km, count(distance_travelled_km) AS kms,
       CAST(sum(passenger_rating) AS BIGINT) AS pr, count(passenger_rating) AS pn,
       CAST(sum(driver_rating) AS BIGINT) AS dr, count(driver_rating) AS dn
FROM fact_trips GROUP BY city_id, date, driver_rating, passenger_type
"""
