"""Trips under way at this moment, per city, from meter readings as they arrive.

The feed's own clock counts: now is the latest pickup that has arrived. A ride ends by a timer once that
clock passes its end, without a further record; a ride of unknown length ends after the longest ride.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridelens.functions.keys import normalize_city_id
from ridelens.functions.sql import sql_canonical_city
from ridelens.sources.tables import RAW_SCHEMAS, read_parquet_if_present
from ridelens.streaming.matching import METER_FILES
from ridelens.streaming.trips import _folders, _run

# No ride lasts longer; a meter that says so was left running.
LONGEST_RIDE_S = 12 * 3600

# Groups that share the rides of one city, so that a large city is followed by many tasks.
GROUPS_PER_CITY = 16

RIDES = ["ride", "begun", "seconds"]
RIDES_STATE = "ride array<bigint>, begun array<bigint>, seconds array<bigint>, counted bigint"
CHANGES = "city_id string, change bigint, latest bigint"
TOTALS = "city_id string, trips bigint, latest bigint, batch_id bigint"


def _follow_rides(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Change in the number of open rides of one group of a city; keeps only rides that may still be open."""
    *kept, counted = state.get if state.exists else ([], [], [], 0)
    rides = pd.DataFrame(dict(zip(RIDES, kept)), dtype="int64")
    now = state.getCurrentWatermarkMs() // 1000 + LONGEST_RIDE_S
    latest = None
    for frame in frames:
        latest = max(latest or frame["begun"].max(), frame["begun"].max())
        now = max(now, latest)
        rides = pd.concat([rides, frame[RIDES]]).groupby(["ride", "begun"], as_index=False)["seconds"].max()
        rides = rides[rides["begun"] + LONGEST_RIDE_S > now]
    rides = rides[rides["begun"] + LONGEST_RIDE_S > now]
    # A length not known yet is stored as -1, so that a known one replaces it.
    ends = rides["begun"] + rides["seconds"].where(rides["seconds"] >= 0, LONGEST_RIDE_S).clip(upper=LONGEST_RIDE_S)
    running = ends[ends > now]
    if len(rides):
        state.update((*(rides[c].tolist() for c in RIDES), len(running)))
        due = running.min() if len(running) else rides["begun"].min() + LONGEST_RIDE_S
        state.setTimeoutTimestamp(int(due - LONGEST_RIDE_S) * 1000 - 1)
    elif state.exists:
        state.remove()
    yield pd.DataFrame({"city_id": [key[0]], "change": [len(running) - counted], "latest": pd.array([latest], "Int64")})


def start_trips_under_way(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                          checkpoint_dir: str | None = None, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, str]:
    """Keep the number of open trips per city up to date; returns the query and its table folder.

    Readings may come in any order, up to the longest ride late; older ones cannot be of an open ride. Each
    micro-batch adds its changes to the totals of the one before. Two folders take turns, so a replayed
    batch starts from the same totals again and old ones do not pile up.
    """
    target, checkpoint = _folders(spark, source_dir, "trips_under_way", target_dir, checkpoint_dir)
    readings = spark.readStream.schema(RAW_SCHEMAS["trip_meter"])
    if max_files_per_trigger:
        readings = readings.option("maxFilesPerTrigger", max_files_per_trigger)
    begun = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("pickup_at"))
    rides = (readings.parquet(f"{source_dir}/{METER_FILES}").filter("pickup_at IS NOT NULL")
             .select(normalize_city_id("city_id").alias("city_id"), F.xxhash64("trip_id").alias("ride"), begun.alias("begun"),
                     F.when(F.col("duration_s") < 0, 0).otherwise(F.coalesce("duration_s", F.lit(-1))).cast("long").alias("seconds"))
             .withColumns({"clock": F.timestamp_seconds("begun"), "part": F.pmod("ride", F.lit(GROUPS_PER_CITY))})
             .withWatermark("clock", f"{LONGEST_RIDE_S} seconds"))
    changes = rides.groupBy("city_id", "part").applyInPandasWithState(
        _follow_rides, CHANGES, RIDES_STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def add(batch: DataFrame, batch_id: int) -> None:
        before = read_parquet_if_present(batch.sparkSession, f"{target}/{(batch_id + 1) % 2}", TOTALS)
        (before.drop("batch_id").unionByName(batch.withColumnRenamed("change", "trips"))
         .groupBy("city_id").agg(F.sum("trips").alias("trips"), F.max("latest").alias("latest"))
         .withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{target}/{batch_id % 2}"))

    query = (changes.writeStream.outputMode("update").foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
    return query, target


def trips_under_way_table(spark: SparkSession, target: str) -> DataFrame:
    """Cities with open trips, their number, and the moment for which it holds."""
    first, second = (read_parquet_if_present(spark, f"{target}/{turn}", TOTALS) for turn in (0, 1))
    totals = first.unionByName(second)
    newest = totals.filter(F.col("batch_id") == totals.agg(F.max("batch_id")).scalar())
    now = newest.agg(F.max("latest")).scalar()
    as_of = F.timestamp_add("SECOND", now, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    return newest.filter("trips > 0").select("city_id", "trips", as_of.alias("as_of"))


def trips_under_way(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                    checkpoint_dir: str | None = None) -> DataFrame:
    """Process all readings that have arrived, then return the trips under way per city."""
    query, target = start_trips_under_way(spark, source_dir, target_dir, checkpoint_dir)
    _run(query)
    return trips_under_way_table(spark, target)


TRIPS_UNDER_WAY_SQL = f"""
WITH r AS (SELECT {sql_canonical_city()} AS city_id, trip_id, pickup_at, max(duration_s) AS s
           FROM trip_meter WHERE pickup_at IS NOT NULL GROUP BY ALL),
n AS (SELECT max(pickup_at) AS as_of FROM r)
SELECT city_id, count(*) AS trips, as_of FROM r, n
WHERE pickup_at + to_seconds(least(coalesce(s, {LONGEST_RIDE_S}), {LONGEST_RIDE_S})) > as_of
GROUP BY ALL
"""
