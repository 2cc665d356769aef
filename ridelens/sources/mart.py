"""One trip table from all feeds: app trips, telephone trips, meter readings and repaired records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.dates import day_type_of, month_start
from ridelens.functions.keys import normalize_city_id, row_key
from ridelens.functions.sql import sql_canonical_city, sql_day
from ridelens.plans.meters import once_per_id
from ridelens.sources.loaders import (
    REJECTED, TYPED_TRIP_COLUMNS, annotate_trips, default_target, first_broken, load_trip_csv, load_trips, read_typed, write_split,
)
from ridelens.sources.tables import broadcast_if_bounded, read_raw

MART_COLUMNS = ("source", "trip_id", "date", "month", "day_type", "city_id", "city_name", "passenger_id", "passenger_type",
                "distance_km", "fare_amount", "passenger_rating", "driver_rating", "pickup_at", "duration_s", "ingested_at")


def single_readings(trips: DataFrame, meter: DataFrame) -> DataFrame:
    """Pickup and duration of the trip ids that stand for one trip and one reading, copies aside.

    Both tables are grouped in one pass, each row as a hash: an id stands for one row if its least and
    greatest hash are the same.
    """
    none = F.lit(None)
    rows = trips.select("trip_id", row_key(trips.columns).alias("trip"), none.cast("long").alias("reading"),
                        none.cast("timestamp_ntz").alias("pickup_at"), none.cast("int").alias("duration_s")).unionByName(
        meter.select("trip_id", none.cast("long").alias("trip"), row_key(meter.columns).alias("reading"), "pickup_at", "duration_s"))
    ends = [end(c).alias(f"{name}_{c}") for c in ("trip", "reading") for name, end in (("least", F.min), ("most", F.max))]
    return (rows.filter("trip_id IS NOT NULL").groupBy("trip_id")
            .agg(*ends, F.max("pickup_at").alias("pickup_at"), F.max("duration_s").alias("duration_s"))
            .filter("least_trip = most_trip AND least_reading = most_reading").select("trip_id", "pickup_at", "duration_s"))


def build_trip_mart(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load both trip feeds, attach city names and meter readings, and write one row per different trip.

    Both loads quarantine what they reject, with the reason. A reading belongs to an app trip only if the
    id stands for one trip and one reading. Every table is replaced as a whole, so a rerun leaves the same
    rows. The mart is partitioned by month, by which reports read it.
    """
    target = target_dir or default_target(spark, source_dir)
    readings = single_readings(*(read_raw(spark, source_dir, name) for name in ("fact_trips", "trip_meter")))
    loaded = load_trips(spark, source_dir, target)
    # Copies share their id, so they are removed where the join has brought them, without another shuffle.
    app = loaded.filter("trip_id IS NOT NULL").join(readings, "trip_id", "left").distinct().unionByName(
        loaded.filter("trip_id IS NULL").distinct(), allowMissingColumns=True).withColumn("source", F.lit("app"))
    phone = load_trip_csv(spark, source_dir, target).distinct().withColumn("source", F.lit("phone"))
    cities = read_raw(spark, source_dir, "dim_city").distinct()
    trips = (app.unionByName(phone, allowMissingColumns=True)
             .withColumns({"month": month_start(F.col("date")), "day_type": day_type_of(F.col("date"))})
             .join(broadcast_if_bounded(cities), "city_id").select(*MART_COLUMNS))
    trips.write.mode("overwrite").partitionBy("month").parquet(f"{target}/trip_mart")
    return spark.read.schema(trips.schema).parquet(f"{target}/trip_mart").select(*MART_COLUMNS)


def repair_rejected_trips(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Complete rejected trips from their meter reading; returns the repaired rows.

    A date that cannot be read becomes the day of the pickup, an unknown city the reading's. Good values
    stay. Both outcomes go to a table of their own beside the trip table, replaced as a whole by each run;
    `all_trips` reads the two together. Only ids of rejected rows are looked up in both feeds.
    """
    target = target_dir or default_target(spark, source_dir)
    trips, meter = (read_raw(spark, source_dir, name) for name in ("fact_trips", "trip_meter"))
    cities = read_raw(spark, source_dir, "dim_city")
    rejected = annotate_trips(trips, cities).filter("reject_reason IS NOT NULL")
    ids = broadcast_if_bounded(rejected.select("trip_id").dropna().distinct())
    single = once_per_id(trips.join(ids, "trip_id", "left_semi")).select("trip_id").join(
        once_per_id(meter.join(ids, "trip_id", "left_semi")).select(
            "trip_id", F.to_date("pickup_at").alias("_day"), normalize_city_id("city_id").alias("_city")), "trip_id")
    known = cities.select(F.col("city_id").alias("_known")).dropna().distinct()
    good = broadcast_if_bounded(known.withColumn("_good", F.lit(True)))
    rows = (rejected.join(good, F.col("city_id") == F.col("_known"), "left").drop("_known")
            .join(single, "trip_id", "left").withColumns({
                "date_repaired": F.col("date").isNull(), "city_repaired": F.col("_good").isNull()})
            .withColumns({"date": F.coalesce("date", "_day"), "city_id": F.when(F.col("_good"), F.col("city_id")).otherwise(F.col("_city"))})
            .drop("_good").join(good, F.col("city_id") == F.col("_known"), "left"))
    reason = first_broken((F.col("date").isNull(), "date_unknown"), (F.col("_good").isNull(), "city_unknown"))
    columns = [*TYPED_TRIP_COLUMNS, "date_repaired", "city_repaired"]
    schema = write_split(rows.select(*columns, "source_date", "source_city_id", reason.alias("reject_reason")), f"{target}/fact_trips_repaired")
    return read_typed(spark, f"{target}/fact_trips_repaired", schema, columns)


def all_trips(spark: SparkSession, target_dir: str) -> DataFrame:
    """The loaded trips and the repaired ones."""
    loaded, repaired = (spark.read.parquet(f"{target_dir}/{name}").filter(F.col("outcome") != REJECTED).select(*TYPED_TRIP_COLUMNS)
                        for name in ("fact_trips", "fact_trips_repaired"))
    return loaded.unionByName(repaired)


REPAIR_REJECTED_TRIPS_SQL = f"""
WITH t AS (SELECT trip_id FROM (SELECT DISTINCT * FROM fact_trips) WHERE trip_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
u AS (SELECT trip_id, any_value(pickup_at)::DATE AS day, any_value({sql_canonical_city()}) AS city
      FROM (SELECT DISTINCT * FROM trip_meter) GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT f.*, {sql_day('f.date')} AS given, {sql_canonical_city('f.city_id')} AS place,
             {sql_canonical_city('f.city_id')} IN (SELECT city_id FROM dim_city) AS known FROM fact_trips f),
x AS (SELECT r.*, coalesce(given, u.day) AS new_date, CASE WHEN known THEN place ELSE u.city END AS new_city
      FROM r JOIN t USING (trip_id) JOIN u USING (trip_id) WHERE given IS NULL OR NOT known)
SELECT trip_id, new_date AS date, new_city AS city_id, passenger_id, passenger_type,
       CAST(distance_travelled_km AS DECIMAL(12,2)) AS distance_km, fare_amount, passenger_rating, driver_rating,
       ingested_at, given IS NULL AS date_repaired, NOT known AS city_repaired
FROM x WHERE new_date IS NOT NULL AND new_city IN (SELECT city_id FROM dim_city)
"""
