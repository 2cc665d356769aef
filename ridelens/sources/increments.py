"""Incremental trip loads by arrival window, resumable after a stop.

Each run appends to the typed trip table the records that arrived after the
last load, split into windows of ``ingested_at``. A window is written as its
own folder (``load_window=<id>/outcome=...``), which writing it again replaces
as a whole, so nothing of a stopped attempt remains. Once its
data is in place the window is committed: one row appended to a manifest
(``_windows``). A restart resumes after the last committed window and readers
see only committed windows, so a stop at any point neither skips nor repeats
a window.

The raw file is in arrival order, so the ``ingested_at`` range filter of a
window prunes Parquet row groups by their min/max statistics: a window reads
little more than its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.loaders import (
    ACCEPTED,
    LOAD_TRIPS_SQL,
    TYPED_TRIP_COLUMNS,
    annotate_trips,
    default_target,
    outcome_of,
)
from ridelens.sources.tables import read_parquet_if_present, read_raw

MANIFEST_SCHEMA = T.StructType([
    T.StructField("load_window", T.StringType()),
    T.StructField("since", T.TimestampNTZType()),
    T.StructField("until", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _window_id(until: dt.datetime) -> str:
    return until.strftime("%Y%m%dT%H%M%S%f")


def _as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def committed_windows(spark: SparkSession, target: str) -> DataFrame:
    """The manifest: one row per committed window, empty before the first load."""
    return read_parquet_if_present(spark, f"{target}/_windows", MANIFEST_SCHEMA)


def last_loaded(spark: SparkSession, target: str) -> dt.datetime | None:
    """The end of the last committed window, or None before the first load."""
    return committed_windows(spark, target).agg(F.max("until")).first()[0]


def _wall_clock(value: dt.datetime):
    """A naive timestamp as a time-zone-free literal, whatever the session's zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _arrived(trips: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    arrived = F.col("ingested_at")
    window = arrived <= _wall_clock(until)
    if since is not None:
        window = window & (arrived > _wall_clock(since))
    return trips.filter(window)


def load_window(spark: SparkSession, source_dir: str, target: str,
                since: dt.datetime | None, until: dt.datetime) -> None:
    """Write and commit the records that arrived in (since, until]."""
    window_id = _window_id(until)
    trips = _arrived(read_raw(spark, source_dir, "fact_trips"), since, until)
    annotated = annotate_trips(trips, read_raw(spark, source_dir, "dim_city"))
    (annotated.withColumn("outcome", outcome_of(F.col("reject_reason")))
     .write.mode("overwrite").partitionBy("outcome")
     .parquet(f"{target}/fact_trips/load_window={window_id}"))
    commit = spark.createDataFrame(
        [(window_id, since, until, dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA)
    commit.write.mode("append").parquet(f"{target}/_windows")


def _stored_schema(spark: SparkSession, source_dir: str) -> T.StructType:
    empty = spark.createDataFrame([], read_raw(spark, source_dir, "fact_trips").schema)
    cities = spark.createDataFrame([], read_raw(spark, source_dir, "dim_city").schema)
    return (annotate_trips(empty, cities)
            .withColumn("load_window", F.lit("")).withColumn("outcome", F.lit("")).schema)


def loaded_trips(spark: SparkSession, source_dir: str, target: str,
                 since=None, until=None) -> DataFrame:
    """Accepted rows of committed windows that arrived in (since, until]."""
    windows = committed_windows(spark, target).select("load_window").distinct()
    schema = _stored_schema(spark, source_dir)
    if windows.isEmpty():
        return spark.createDataFrame([], schema).select(*TYPED_TRIP_COLUMNS)
    rows = (spark.read.schema(schema).parquet(f"{target}/fact_trips")
            .filter(F.col("outcome") == ACCEPTED).join(windows, "load_window", "left_semi"))
    if until is not None:
        rows = _arrived(rows, _as_timestamp(since), _as_timestamp(until))
    elif since is not None:
        rows = rows.filter(F.col("ingested_at") > _wall_clock(_as_timestamp(since)))
    return rows.select(*TYPED_TRIP_COLUMNS)


def append_new_trips(spark: SparkSession, source_dir: str, since=None, until=None,
                     target_dir: str | None = None, step: dt.timedelta | None = None) -> DataFrame:
    """Load what arrived after the last committed window, up to ``until``; return (since, until].

    ``until`` defaults to the latest arrival in the source. With ``step`` the
    gap is loaded in windows of that length, each committed on its own, so a
    stop loses at most one window's work. Returns the accepted rows that
    arrived after ``since`` (from the beginning when None) and by ``until``,
    with the columns of the batch load.
    """
    target = target_dir or f"{default_target(spark, source_dir)}/increments"
    until = _as_timestamp(until) or (read_raw(spark, source_dir, "fact_trips")
                                     .agg(F.max("ingested_at")).first()[0])
    if until is None:
        return loaded_trips(spark, source_dir, target, since, until)
    start = last_loaded(spark, target)
    if start is None or start < until:
        for end in _window_ends(spark, source_dir, start, until, step):
            load_window(spark, source_dir, target, start, end)
            start = end
    return loaded_trips(spark, source_dir, target, since, until)


def _window_ends(spark: SparkSession, source_dir: str, start: dt.datetime | None,
                 until: dt.datetime, step: dt.timedelta | None) -> list[dt.datetime]:
    """Ends of the windows covering (start, until]; the first load starts at the first arrival."""
    if step is None:
        return [until]
    first = start or (read_raw(spark, source_dir, "fact_trips")
                      .agg(F.min("ingested_at")).first()[0])
    ends, end = [], first + step
    while end < until:
        ends.append(end)
        end += step
    return [*ends, until]


# Loading every window up to the latest arrival gives exactly the batch load.
APPEND_NEW_TRIPS_SQL = LOAD_TRIPS_SQL
