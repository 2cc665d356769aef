"""Demand reports: when and how much people ride.

Trips are read through the trip-day rollup (``Tables.trip_days``): row
counts and sums per city id, day, driver rating and app tag, built from
trips with partial aggregation. Reports re-aggregate it by city plus a day
or month key before any dimension is attached; windows run only over those
aggregated rows, never over raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import is_weekday, is_weekend, month_start, parse_day
from ridelens.functions.numeric import rounded_quotient, unrounded_quotient
from ridelens.operators.ranking import label_at_extreme, top_and_bottom
from ridelens.functions.sql import sql_day, sql_ratio
from ridelens.plans.common import MONEY, lookback_cutoff, rows_where, with_city_name
from ridelens.sources.tables import Tables, tables_job


def _day_type_counts(tables: Tables) -> DataFrame:
    day = parse_day("date")
    per_id = (tables.trip_days.groupBy("city_id")
              .agg(rows_where(is_weekend(day)).alias("weekend_trips"),
                   rows_where(is_weekday(day)).alias("weekday_trips")))
    return (with_city_name(per_id, tables)
            .groupBy("city_name")
            .agg(F.sum("weekend_trips").alias("weekend_trips"),
                 F.sum("weekday_trips").alias("weekday_trips")))


@tables_job
def weekend_weekday_trips(tables: Tables) -> DataFrame:
    """Trip rows per city dated Saturday-Sunday and Monday-Friday, from the trip's own date."""
    return _day_type_counts(tables)


@tables_job
def city_travel_profile(tables: Tables, per_day: bool = False) -> DataFrame:
    """``Tourism`` when weekend trips outnumber weekday trips, else ``Business``.

    With ``per_day`` the comparison is per day: weekend / 2 against weekday / 5.
    """
    counts = _day_type_counts(tables)
    if per_day:
        tourism = F.col("weekend_trips") * 5 > F.col("weekday_trips") * 2
    else:
        tourism = F.col("weekend_trips") > F.col("weekday_trips")
    return counts.withColumn(
        "city_specific", F.when(tourism, F.lit("Tourism")).otherwise(F.lit("Business")))


def _calendar_trip_counts(tables: Tables, month_key) -> DataFrame:
    """Non-null trip ids per city name and calendar month, via the calendar's date text."""
    per_day = tables.trip_days.groupBy("city_id", "date").agg(F.sum("trips").alias("n"))
    days = tables.calendar_dim.select("date", month_key.alias("month"))
    joined = with_city_name(per_day.join(days, "date"), tables)
    return joined.groupBy("city_name", "month").agg(F.sum("n").alias("trips"))


@tables_job
def peak_and_low_month(tables: Tables) -> DataFrame:
    """Each city's busiest and quietest month name; ties go to the alphabetically first."""
    counts = _calendar_trip_counts(tables, F.col("month_name"))
    return counts.groupBy("city_name").agg(
        label_at_extreme("month", "trips", "month", highest=True).alias("highest_trip_month"),
        label_at_extreme("month", "trips", "month", highest=False).alias("lowest_trip_month"))


@tables_job
def peak_and_low_month_by_year(tables: Tables) -> DataFrame:
    """Each city's busiest and quietest calendar month, year kept; ties go to the earliest."""
    counts = _calendar_trip_counts(tables, parse_day("start_of_month"))
    return counts.groupBy("city_name").agg(
        label_at_extreme("month", "trips", "month", highest=True).alias("highest_trip_month"),
        label_at_extreme("month", "trips", "month", highest=False).alias("lowest_trip_month"))


@tables_job
def actual_trips_by_day_type(tables: Tables, as_of=None, months: int = 6) -> DataFrame:
    """Trips and revenue per city and calendar day type.

    With ``as_of`` only days on or after ``as_of`` minus ``months`` count,
    mirroring the day-type target report.
    """
    per_day = (tables.trip_days.groupBy("city_id", "date")
               .agg(F.sum("trips").alias("n"), F.sum("fare").alias("fare")))
    days = tables.calendar_dim.select("date", "day_type", parse_day("date").alias("day"))
    if as_of is not None:
        days = days.filter(F.col("day") >= lookback_cutoff(tables, as_of, months))
    joined = with_city_name(per_day.join(days, "date"), tables)
    return (joined.groupBy("city_name", "day_type")
            .agg(F.sum("n").alias("trips"), F.sum("fare").cast(MONEY).alias("revenue"))
            .orderBy("city_name", "day_type"))


@tables_job
def top_bottom_cities_by_actual_trips(tables: Tables, n: int = 3) -> DataFrame:
    """The ``n`` cities with the most and the fewest trips taken; cities without trips count 0."""
    per_id = tables.trip_days.groupBy("city_id").agg(F.sum("trips").alias("n"))
    totals = (tables.city_dim.join(per_id, "city_id", "left")
              .groupBy("city_name").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_trips")))
    picked = top_and_bottom(totals, "total_trips", n, ["city_name"])
    return picked.orderBy("_rank_desc").select("city_name", "total_trips")


@tables_job
def monthly_trip_counts(tables: Tables) -> DataFrame:
    """Non-null trip ids per city name and calendar month of a parseable trip date."""
    month = month_start(parse_day("date"))
    per_id = (tables.trip_days.filter(month.isNotNull())
              .groupBy("city_id", month.alias("month"))
              .agg(F.sum("trips").alias("trips")))
    return (with_city_name(per_id, tables)
            .groupBy("city_name", "month").agg(F.sum("trips").alias("trips")))


@tables_job
def trip_growth_month_over_month(tables: Tables) -> DataFrame:
    """Monthly trips per city with the change from the previous calendar month.

    ``previous_trips`` is NULL when the city has no row for the month before.
    """
    counts = monthly_trip_counts(tables)
    w = Window.partitionBy("city_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_trips = F.lag("trips").over(w)
    return (counts
            .withColumn("previous_trips",
                        F.when(F.add_months(prev_month, 1) == F.col("month"), prev_trips))
            .withColumn("growth",
                        rounded_quotient(F.col("trips") - F.col("previous_trips"),
                                         F.col("previous_trips"), factor=100))
            .orderBy("city_name", "month"))


@tables_job
def monthly_trip_series(tables: Tables) -> DataFrame:
    """Per city, the monthly trip counts from its first to its last month, gaps as 0.

    One row per city holding ``first``, ``months`` and the ordered ``series``
    of counts. The series is built from the city's aggregated months, which
    the calendar span bounds, never from raw trips.
    """
    counts = monthly_trip_counts(tables)
    by_city = counts.groupBy("city_name").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "trips"))).alias("by_month"),
        F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    return by_city.select(
        "city_name", "first",
        F.transform(months, lambda m: F.coalesce(F.col("by_month")[m], F.lit(0).cast("long")))
        .alias("series"))


@tables_job
def smoothed_monthly_trips(tables: Tables, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed monthly trips per city.

    The first month's level is its count; each later level is
    ``alpha * trips + (1 - alpha) * previous level``. Empty months count 0.
    """
    series = monthly_trip_series(tables)
    levels = F.aggregate(
        F.col("series"), F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(
            F.when(F.size(acc) == 0, x.cast("double"))
             .otherwise(F.lit(alpha) * x + F.lit(1 - alpha) * F.element_at(acc, -1)))))
    rows = F.arrays_zip(F.col("series").alias("trips"), levels.alias("level"))
    return (series.select("city_name", "first", F.posexplode(rows).alias("t", "r"))
            .select("city_name",
                    F.add_months(F.col("first"), F.col("t")).alias("month"),
                    F.col("r.trips").alias("trips"), F.col("r.level").alias("level"))
            .orderBy("city_name", "month"))


@tables_job
def monthly_trip_trend_forecast(tables: Tables) -> DataFrame:
    """A least-squares line through each city's monthly trips, and next month's forecast.

    Months are indexed t = 0, 1, ... from the city's first month. Sums are
    exact integers; one division gives each coefficient. A single month gives
    slope 0 and that month's count as intercept.
    """
    series = monthly_trip_series(tables)
    points = series.select("city_name", "first", F.posexplode("series").alias("t", "y"))
    whole = "decimal(38,0)"
    sums = (points.groupBy("city_name", "first")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.sum(F.col("t").cast(whole)).alias("st"),
                 F.sum(F.col("y").cast(whole)).alias("sy"),
                 F.sum((F.col("t") * F.col("t")).cast(whole)).alias("stt"),
                 F.sum((F.col("t") * F.col("y")).cast(whole)).alias("sty")))
    n = F.col("months").cast(whole)
    sxx = n * F.col("stt") - F.col("st") * F.col("st")
    sxy = n * F.col("sty") - F.col("st") * F.col("sy")
    slope = F.coalesce(unrounded_quotient(sxy, sxx), F.lit(0.0))
    return (sums
            .withColumn("slope", slope)
            .withColumn("intercept",
                        (F.col("sy").cast("double") - F.col("slope") * F.col("st").cast("double"))
                        / F.col("months"))
            .withColumn("forecast_month", F.add_months("first", F.col("months").cast("int")))
            .withColumn("forecast", F.col("intercept") + F.col("slope") * F.col("months"))
            .select("city_name", "months", "intercept", "slope", "forecast_month", "forecast"))


@tables_job
def driver_rating_distribution(tables: Tables) -> DataFrame:
    """Trips per city and driver rating, with each rating's share of the rated trips."""
    per_id = tables.trip_days.groupBy("city_id", "driver_rating").agg(F.sum("rows").alias("n"))
    per_name = (with_city_name(per_id, tables)
                .groupBy("city_name", "driver_rating").agg(F.sum("n").alias("trips")))
    rated = F.sum(F.when(F.col("driver_rating").isNotNull(), F.col("trips"))).over(
        Window.partitionBy("city_name"))
    return (per_name
            .withColumn("share", F.when(F.col("driver_rating").isNotNull(),
                                        rounded_quotient(F.col("trips"), rated, factor=100)))
            .orderBy("city_name", "driver_rating"))


@tables_job
def ratings_by_city_month(tables: Tables) -> DataFrame:
    """Mean passenger and driver ratings per city and calendar month, unrounded."""
    month = month_start(parse_day("date"))
    per_id = (tables.trip_days.filter(month.isNotNull())
              .groupBy("city_id", month.alias("month"))
              .agg(*[F.sum(c).alias(c) for c in ("pr", "pn", "dr", "dn")]))
    per_name = (with_city_name(per_id, tables)
                .groupBy("city_name", "month")
                .agg(*[F.sum(c).alias(c) for c in ("pr", "pn", "dr", "dn")]))
    return (per_name
            .select("city_name", "month",
                    unrounded_quotient(F.col("pr"), F.col("pn")).alias("avg_passenger_rating"),
                    unrounded_quotient(F.col("dr"), F.col("dn")).alias("avg_driver_rating"),
                    F.col("pn").alias("rated_trips"))
            .orderBy("city_name", "month"))


@tables_job
def passenger_type_mix(tables: Tables) -> DataFrame:
    """Trips per city-month by the app's ``new`` / ``repeat`` tag, and the repeat share."""
    month = month_start(parse_day("date"))
    kind = F.col("passenger_type")
    per_id = (tables.trip_days.filter(month.isNotNull())
              .groupBy("city_id", month.alias("month"))
              .agg(rows_where(kind == "new").alias("new_trips"),
                   rows_where(kind == "repeat").alias("repeat_trips"),
                   F.sum("rows").alias("rows")))
    per_name = (with_city_name(per_id, tables)
                .groupBy("city_name", "month")
                .agg(*[F.sum(c).alias(c) for c in ("new_trips", "repeat_trips", "rows")]))
    return (per_name
            .withColumn("untagged_trips",
                        F.col("rows") - F.col("new_trips") - F.col("repeat_trips"))
            .withColumn("repeat_share",
                        rounded_quotient(F.col("repeat_trips"),
                                         F.col("new_trips") + F.col("repeat_trips"), factor=100))
            .orderBy("city_name", "month")
            .select("city_name", "month", "new_trips", "repeat_trips", "untagged_trips",
                    "repeat_share"))


# SQL statements of the reports above, over the raw tables.

_CITY_TRIPS = "fact_trips t JOIN dim_city c ON t.city_id = c.city_id"

_DAY_TYPE_COUNTS = f"""
SELECT c.city_name,
       count(*) FILTER (WHERE isodow({sql_day('t.date')}) IN (6, 7)) AS weekend_trips,
       count(*) FILTER (WHERE isodow({sql_day('t.date')}) BETWEEN 1 AND 5) AS weekday_trips
FROM {_CITY_TRIPS} GROUP BY c.city_name
"""

WEEKEND_WEEKDAY_TRIPS_SQL = _DAY_TYPE_COUNTS

CITY_TRAVEL_PROFILE_SQL = f"""
SELECT *, CASE WHEN weekend_trips > weekday_trips THEN 'Tourism' ELSE 'Business' END
            AS city_specific
FROM ({_DAY_TYPE_COUNTS})
"""

ACTUAL_TRIPS_BY_DAY_TYPE_SQL = """
SELECT c.city_name, d.day_type, count(t.trip_id) AS trips,
       CAST(sum(t.fare_amount) AS DECIMAL(38,2)) AS revenue
FROM fact_trips t JOIN dim_date d ON t.date = d.date JOIN dim_city c ON t.city_id = c.city_id
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

TOP_BOTTOM_CITIES_BY_ACTUAL_TRIPS_SQL = """
WITH per_id AS (SELECT city_id, count(trip_id) AS n FROM fact_trips GROUP BY city_id),
totals AS (
  SELECT c.city_name, coalesce(sum(p.n), 0) AS total_trips
  FROM dim_city c LEFT JOIN per_id p ON c.city_id = p.city_id GROUP BY c.city_name),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_trips DESC, city_name NULLS FIRST) AS rank_high,
            row_number() OVER (ORDER BY total_trips, city_name NULLS FIRST) AS rank_low
  FROM totals)
SELECT city_name, CAST(total_trips AS BIGINT) AS total_trips FROM ranked
WHERE rank_high <= 3 OR rank_low <= 3 ORDER BY rank_high
"""

_MONTHLY_COUNTS = f"""
counts AS (
  SELECT c.city_name, date_trunc('month', {sql_day('t.date')})::DATE AS month,
         count(t.trip_id) AS trips
  FROM {_CITY_TRIPS} WHERE {sql_day('t.date')} IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT city_name, min(month) AS first, max(month) AS last FROM counts GROUP BY 1),
grid AS (
  SELECT city_name, first,
         CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans),
series AS (
  SELECT g.city_name, g.first, g.month, datediff('month', g.first, g.month) AS t,
         coalesce(c.trips, 0) AS trips
  FROM grid g LEFT JOIN counts c
    ON g.city_name IS NOT DISTINCT FROM c.city_name AND g.month = c.month)
"""

SMOOTHED_MONTHLY_TRIPS_SQL = f"""
WITH RECURSIVE {_MONTHLY_COUNTS},
smooth AS (
  SELECT city_name, month, t, trips, CAST(trips AS DOUBLE) AS level FROM series WHERE t = 0
  UNION ALL
  SELECT s.city_name, s.month, s.t, s.trips,
         CAST(0.3 AS DOUBLE) * s.trips + CAST(0.7 AS DOUBLE) * p.level
  FROM smooth p JOIN series s
    ON s.city_name IS NOT DISTINCT FROM p.city_name AND s.t = p.t + 1)
SELECT city_name, month, CAST(trips AS BIGINT) AS trips, level FROM smooth
ORDER BY city_name, month
"""

MONTHLY_TRIP_TREND_FORECAST_SQL = f"""
WITH {_MONTHLY_COUNTS},
fit AS (
  SELECT city_name, first, count(*) AS months,
         coalesce(regr_slope(trips, t), 0) AS slope, avg(trips) AS mean_y, avg(t) AS mean_t
  FROM series GROUP BY city_name, first)
SELECT city_name, months, mean_y - slope * mean_t AS intercept, slope,
       CAST(first + to_months(CAST(months AS INTEGER)) AS DATE) AS forecast_month,
       mean_y - slope * mean_t + slope * months AS forecast
FROM fit
"""

DRIVER_RATING_DISTRIBUTION_SQL = f"""
WITH per AS (
  SELECT c.city_name, t.driver_rating, count(*) AS trips FROM {_CITY_TRIPS} GROUP BY 1, 2)
SELECT city_name, driver_rating, trips,
       CASE WHEN driver_rating IS NOT NULL THEN {sql_ratio(
           'trips', 'sum(CASE WHEN driver_rating IS NOT NULL THEN trips END) '
                    'OVER (PARTITION BY city_name)', 100)} END AS share
FROM per ORDER BY city_name NULLS FIRST, driver_rating NULLS FIRST
"""

RATINGS_BY_CITY_MONTH_SQL = f"""
SELECT c.city_name, date_trunc('month', {sql_day('t.date')})::DATE AS month,
       CAST(sum(t.passenger_rating) AS DOUBLE) / count(t.passenger_rating) AS avg_passenger_rating,
       CAST(sum(t.driver_rating) AS DOUBLE) / count(t.driver_rating) AS avg_driver_rating,
       count(t.passenger_rating) AS rated_trips
FROM {_CITY_TRIPS} WHERE {sql_day('t.date')} IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

PASSENGER_TYPE_MIX_SQL = f"""
WITH mix AS (
  SELECT c.city_name, date_trunc('month', {sql_day('t.date')})::DATE AS month,
         count(*) FILTER (WHERE t.passenger_type = 'new') AS new_trips,
         count(*) FILTER (WHERE t.passenger_type = 'repeat') AS repeat_trips,
         count(*) FILTER (WHERE t.passenger_type IS NULL
                          OR t.passenger_type NOT IN ('new', 'repeat')) AS untagged_trips
  FROM {_CITY_TRIPS} WHERE {sql_day('t.date')} IS NOT NULL GROUP BY 1, 2)
SELECT *, {sql_ratio('repeat_trips', 'new_trips + repeat_trips', 100)} AS repeat_share
FROM mix ORDER BY 1 NULLS FIRST, 2
"""

TRIP_GROWTH_MONTH_OVER_MONTH_SQL = f"""
WITH counts AS (
  SELECT c.city_name, date_trunc('month', {sql_day('t.date')})::DATE AS month,
         count(t.trip_id) AS trips
  FROM {_CITY_TRIPS} WHERE {sql_day('t.date')} IS NOT NULL GROUP BY 1, 2)
SELECT a.city_name, a.month, a.trips, b.trips AS previous_trips,
       {sql_ratio('a.trips - b.trips', 'b.trips', 100)} AS growth
FROM counts a LEFT JOIN counts b
  ON a.city_name IS NOT DISTINCT FROM b.city_name AND b.month = a.month - INTERVAL 1 MONTH
ORDER BY 1 NULLS FIRST, 2
"""
