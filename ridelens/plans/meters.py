"""Reports over taximeter readings: when rides begin, how long they last and what they earn.

Readings grow with traffic. Copies delivered twice are removed by a hash of the whole row, which
spreads a busy city evenly; what follows aggregates on each task before it shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import as_date_literal, parse_day
from ridelens.functions.numeric import cents, rounded_quotient
from ridelens.functions.sql import sql_cents, sql_day, sql_ratio
from ridelens.sources.tables import Tables, broadcast_if_bounded, tables_job

# A longer ride is a meter left running.
MAX_RIDE_SECONDS = 12 * 3600

ROWS_PER_TASK = 500_000


def different_readings(readings: DataFrame, keep: Column) -> DataFrame:
    """Readings for which `keep` holds, copies removed, in tasks of about half a million rows however many there are.

    Readings hardly repeat, so they are dealt by the whole row before copies are looked for: looking on
    both sides of the shuffle would hold every row of a file's split in memory for nothing. The count that
    sets the number of tasks reads no rows of a Parquet table.
    """
    tasks = -(-readings.count() // ROWS_PER_TASK) or 1
    return readings.filter(keep).repartition(tasks, *readings.columns).distinct()


def _rode() -> Column:
    """True for readings with a begin and a plausible length."""
    return F.col("pickup_at").isNotNull() & (F.col("duration_s") > 0) & (F.col("duration_s") < MAX_RIDE_SECONDS)


@tables_job
def hourly_demand(tables: Tables) -> DataFrame:
    """Trips begun per city, day type and hour of the day, hours without trips included.

    `trips_per_day` divides by all calendar days of the day type.
    """
    days = tables.calendar.select(parse_day("date").alias("day"), "day_type").dropna().distinct()
    cities = tables.city.filter("city_id IS NOT NULL").groupBy("city_id").agg(F.min("city_name").alias("city_name"))
    begun = (tables.meter.filter("pickup_at IS NOT NULL").distinct()
             .groupBy("city_id", F.to_date("pickup_at").alias("day"), F.hour("pickup_at").alias("hour")).count()
             .join(broadcast_if_bounded(days), "day")
             .groupBy("city_id", "day_type", "hour").agg(F.sum("count").alias("trips")))
    types = days.groupBy("day_type").agg(F.count("*").alias("days"))
    hours = types.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    grid = cities.crossJoin(broadcast_if_bounded(hours))  # cities x day types x hours, whatever the traffic
    trips = F.coalesce("trips", F.lit(0))
    return grid.join(begun, ["city_id", "day_type", "hour"], "left").select(
        "city_id", "city_name", "day_type", "hour", trips.alias("trips"),
        (trips / F.col("days")).alias("trips_per_day"))


HOURLY_DEMAND_SQL = f"""
WITH d AS (SELECT DISTINCT {sql_day('date')} AS day, day_type FROM dim_date
           WHERE {sql_day('date')} IS NOT NULL AND day_type IS NOT NULL),
c AS (SELECT city_id, min(city_name) AS city_name FROM dim_city WHERE city_id IS NOT NULL GROUP BY 1),
m AS (SELECT DISTINCT * FROM trip_meter)
SELECT c.city_id, c.city_name, k.day_type, CAST(h.hour AS INT) AS hour, count(m.city_id) AS trips,
       count(m.city_id) / any_value(k.days) AS trips_per_day
FROM c CROSS JOIN (SELECT day_type, count(*) AS days FROM d GROUP BY 1) k CROSS JOIN range(24) h(hour)
LEFT JOIN (m JOIN d ON m.pickup_at::DATE = d.day)
  ON m.city_id = c.city_id AND d.day_type = k.day_type AND hour(m.pickup_at) = h.hour
GROUP BY ALL
"""


def once_per_id(rows: DataFrame) -> DataFrame:
    """Rows whose trip_id stands for one row once exact copies are removed.

    An id stands for one row if its least and its greatest row are the same. Both are found on each
    task before the shuffle, so an id carried by very many rows fills no task.
    """
    row = F.struct(*[c for c in rows.columns if c != "trip_id"])
    ends = rows.filter("trip_id IS NOT NULL").groupBy("trip_id").agg(F.min(row).alias("a"), F.max(row).alias("b"))
    return ends.filter("a <=> b").select("trip_id", "a.*")


@tables_job
def fare_per_minute(tables: Tables) -> DataFrame:
    """Total fare over total minutes of the rides begun per city and hour of the day.

    Trips and readings pair by trip_id; ids that stand for several trips are left out.
    """
    fares = once_per_id(tables.trips).select("trip_id", "fare_amount").filter("fare_amount IS NOT NULL")
    rides = once_per_id(tables.meter).filter(_rode())
    sums = (fares.join(rides, "trip_id").groupBy("city_id", F.hour("pickup_at").alias("hour"))
            .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fare"), F.sum("duration_s").alias("seconds")))
    return sums.select("city_id", "hour", "trips", rounded_quotient(
        cents(F.col("fare")) * 60, F.col("seconds") * 100).alias("fare_per_minute"))


FARE_PER_MINUTE_SQL = f"""
WITH t AS (SELECT trip_id, any_value(fare_amount) AS fare FROM (SELECT DISTINCT * FROM fact_trips)
           GROUP BY 1 HAVING count(*) = 1),
u AS (SELECT trip_id, any_value(city_id) AS city_id, any_value(pickup_at) AS pickup_at,
             any_value(duration_s) AS duration_s
      FROM (SELECT DISTINCT * FROM trip_meter) GROUP BY 1 HAVING count(*) = 1),
s AS (SELECT city_id, CAST(hour(pickup_at) AS INT) AS hour, count(*) AS trips, sum(fare) AS fare,
             sum(duration_s) AS seconds
      FROM t JOIN u USING (trip_id)
      WHERE fare IS NOT NULL AND pickup_at IS NOT NULL AND duration_s > 0 AND duration_s < 43200 GROUP BY 1, 2)
SELECT city_id, hour, trips, {sql_ratio(sql_cents('fare'), '(seconds * 100)', 60)} AS fare_per_minute FROM s
"""


@tables_job
def peak_concurrent_trips(tables: Tables) -> DataFrame:
    """The most trips under way at one moment of each city and day, and the first such moment.

    A trip past midnight belongs to both days; one that ends as another begins does not overlap it.
    Begins and ends are summed per moment before they are put in order, so the ordered rows of one
    city and day are bounded by the seconds of a day.
    """
    end = F.timestamp_add("SECOND", F.col("duration_s"), F.col("pickup_at"))
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end"))
    rides = (different_readings(tables.meter, _rode()).withColumn("end", end)
             .withColumn("day", F.explode(F.sequence(F.to_date("pickup_at"), F.to_date(last)))))
    begin = F.greatest("pickup_at", F.col("day").cast("timestamp_ntz"))
    steps = F.array(F.struct(begin.alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))
    moments = (rides.select("city_id", "day", F.inline(steps))
               .filter(F.to_date("at") == F.col("day"))
               .groupBy("city_id", "day", "at").agg(F.sum("step").alias("step")))
    under_way = F.sum("step").over(Window.partitionBy("city_id", "day").orderBy("at"))
    best = F.min(F.struct((-F.col("under_way")).alias("n"), "at"))
    return (moments.withColumn("under_way", under_way).groupBy("city_id", "day").agg(best.alias("best"))
            .select("city_id", "day", (-F.col("best.n")).alias("peak_trips"), F.col("best.at").alias("peak_at")))


PEAK_CONCURRENT_TRIPS_SQL = """
WITH r AS (SELECT DISTINCT *, pickup_at + to_seconds(duration_s) AS stop FROM trip_meter
           WHERE pickup_at IS NOT NULL AND duration_s > 0 AND duration_s < 43200),
p AS (SELECT city_id, pickup_at::DATE AS day, pickup_at AS start, stop FROM r
      UNION ALL
      SELECT city_id, stop::DATE, stop::DATE::TIMESTAMP, stop FROM r
      WHERE stop::DATE > pickup_at::DATE AND stop > stop::DATE::TIMESTAMP),
e AS (SELECT city_id, day, moment, sum(step) AS step
      FROM (SELECT city_id, day, start AS moment, 1 AS step FROM p UNION ALL SELECT city_id, day, stop, -1 FROM p)
      GROUP BY ALL),
n AS (SELECT city_id, day, moment, sum(step) OVER (PARTITION BY city_id, day ORDER BY moment) AS n FROM e)
SELECT city_id, day, CAST(n AS BIGINT) AS peak_trips, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY city_id, day ORDER BY n DESC, moment) = 1
"""


@tables_job
def hourly_demand_forecast(tables: Tables, first_day: str | dt.date | None = None, weeks: int = 8) -> DataFrame:
    """Expected trips of every city for each hour of the week from `first_day`, beside the actual ones.

    The forecast is the mean count of the same weekday and hour over the `weeks` before `first_day`;
    nothing later enters it. Without `first_day` the last seven days of the readings are forecast.
    `actual_trips` is null on days after the last reading.
    """
    begun = tables.meter.filter("pickup_at IS NOT NULL")
    last = begun.agg(F.to_date(F.max("pickup_at")).alias("last")).first()["last"]
    first = first_day or (last or dt.date(1970, 1, 7)) - dt.timedelta(days=6)
    first = as_date_literal(first)
    ahead = F.datediff("day", first)
    counts = (begun.distinct()
              .groupBy("city_id", F.to_date("pickup_at").alias("day"), F.hour("pickup_at").alias("hour")).count()
              .groupBy("city_id", (F.pmod(ahead, F.lit(7)) * 24 + F.col("hour")).alias("slot"))
              .agg(F.sum(F.when(ahead.between(-7 * weeks, -1), F.col("count"))).alias("past"),
                   F.sum(F.when(ahead.between(0, 6), F.col("count"))).alias("actual"),
                   F.min("day").alias("since")))
    slots = F.map_from_entries(F.collect_list(F.struct("slot", F.struct("past", "actual"))))
    cities = counts.groupBy("city_id").agg(slots.alias("slots"), F.min("since").alias("since")).filter(F.col("since") < first)
    day = F.date_add(first, F.floor(F.col("slot") / 24).cast("int"))
    found = F.try_element_at("slots", F.col("slot"))
    return (cities.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(167))))
            .select("city_id",
                    F.timestamp_add("HOUR", F.col("slot") % 24, day.cast("timestamp_ntz")).alias("hour_start"),
                    (F.coalesce(found["past"], F.lit(0)) / F.lit(weeks)).cast("double").alias("forecast_trips"),
                    F.when(day <= F.lit(last), F.coalesce(found["actual"], F.lit(0))).alias("actual_trips")))
