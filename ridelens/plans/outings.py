"""How one passenger's rides follow each other: overlapping rides, and outings of several rides.

Rides are trips paired with their meter reading. A passenger may hold very many rides, so both reports
cut time into slots first: work is dealt by passenger and slot, never by passenger alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.plans.common import MONEY
from ridelens.plans.meters import MAX_RIDE_SECONDS, _rode, once_per_id
from ridelens.sources.tables import Tables, tables_job

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def passenger_rides(tables: Tables) -> DataFrame:
    """Trips of known passengers with the begin and length of the ride: trip_id, passenger_id, fare_amount, pickup_at, duration_s.

    Ids that stand for several trips or readings are left out.
    """
    trips = once_per_id(tables.trips).filter("passenger_id IS NOT NULL").select("trip_id", "passenger_id", "fare_amount")
    readings = once_per_id(tables.meter).filter("pickup_at IS NOT NULL").select("trip_id", "pickup_at", "duration_s")
    return trips.join(readings, "trip_id")


def _slot(at: str, seconds: int) -> Column:
    """Number of the time slot of that length."""
    return F.floor(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(at)) / F.lit(seconds * 1_000_000))


@tables_job
def overlapping_rides(tables: Tables) -> DataFrame:
    """Pairs of one passenger's rides that were under way at the same time, with the shared seconds.

    No ride lasts twelve hours, so the later one begins in the same slot of that length as the earlier
    one or in the next; only rides that meet in a slot are compared.
    """
    rides = (passenger_rides(tables).filter(_rode()).withColumn("slot", _slot("pickup_at", MAX_RIDE_SECONDS))
             .withColumn("end", F.timestamp_add("SECOND", F.col("duration_s"), F.col("pickup_at"))))
    first = rides.select("passenger_id", F.col("trip_id").alias("first_trip_id"), F.col("pickup_at").alias("begun"),
                         F.col("end").alias("first_end"), F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    second = rides.select("passenger_id", "slot", F.col("trip_id").alias("second_trip_id"), "pickup_at", "end")
    later = (F.col("pickup_at") > F.col("begun")) | (
        (F.col("pickup_at") == F.col("begun")) & (F.col("second_trip_id") > F.col("first_trip_id")))
    return (first.join(second, ["passenger_id", "slot"]).filter(later & (F.col("pickup_at") < F.col("first_end")))
            .select("passenger_id", "first_trip_id", "second_trip_id", F.col("pickup_at").alias("overlap_from"),
                    F.timestamp_diff("SECOND", F.col("pickup_at"), F.least("first_end", "end")).alias("overlap_s")))


_SQL_RIDES = """
t AS (SELECT trip_id, any_value(passenger_id) AS passenger_id, any_value(fare_amount) AS fare
      FROM (SELECT DISTINCT * FROM fact_trips) GROUP BY 1 HAVING count(*) = 1),
u AS (SELECT trip_id, any_value(pickup_at) AS pickup_at, any_value(duration_s) AS duration_s
      FROM (SELECT DISTINCT * FROM trip_meter) GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT * FROM t JOIN u USING (trip_id) WHERE passenger_id IS NOT NULL AND pickup_at IS NOT NULL)
"""

OVERLAPPING_RIDES_SQL = f"""
WITH {_SQL_RIDES},
d AS (SELECT *, pickup_at + to_seconds(duration_s) AS stop FROM r WHERE duration_s > 0 AND duration_s < 43200)
SELECT a.passenger_id, a.trip_id AS first_trip_id, b.trip_id AS second_trip_id, b.pickup_at AS overlap_from,
       date_diff('second', b.pickup_at, least(a.stop, b.stop)) AS overlap_s
FROM d a JOIN d b ON a.passenger_id = b.passenger_id AND (a.pickup_at, a.trip_id) < (b.pickup_at, b.trip_id)
  AND b.pickup_at < a.stop
"""


@tables_job
def passenger_outings(tables: Tables, gap: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """Rides of one passenger that each begin at most `gap` after the one before, as one outing.

    Rides in one slot of that length always belong together, so they are summed before they are put in
    order; what a passenger has to sort is bounded by the slots of the calendar.
    """
    seconds = int(gap.total_seconds())
    slots = (passenger_rides(tables).groupBy("passenger_id", _slot("pickup_at", seconds).alias("slot"))
             .agg(F.min("pickup_at").alias("first"), F.max("pickup_at").alias("last"),
                  F.count("*").alias("trips"), F.sum("fare_amount").alias("fare")))
    in_order = Window.partitionBy("passenger_id").orderBy("slot")
    waited = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = F.when(waited <= seconds * 1_000_000, 0).otherwise(1)
    return (slots.withColumn("begins", begins).withColumn("outing", F.sum("begins").over(in_order))
            .groupBy("passenger_id", "outing")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("last_pickup_at"),
                 F.sum("trips").alias("trips"), F.sum("fare").cast(MONEY).alias("fare"))
            .drop("outing"))


PASSENGER_OUTINGS_SQL = f"""
WITH {_SQL_RIDES},
b AS (SELECT *, CASE WHEN pickup_at - lag(pickup_at) OVER w <= INTERVAL 4 HOUR THEN 0 ELSE 1 END AS begins
      FROM r WINDOW w AS (PARTITION BY passenger_id ORDER BY pickup_at, trip_id)),
o AS (SELECT *, sum(begins) OVER (PARTITION BY passenger_id ORDER BY pickup_at, trip_id) AS outing FROM b)
SELECT passenger_id, min(pickup_at) AS started_at, max(pickup_at) AS last_pickup_at, count(*) AS trips,
       CAST(sum(fare) AS DECIMAL(38,2)) AS fare
FROM o GROUP BY passenger_id, outing
"""
