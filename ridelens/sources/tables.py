"""The eight raw tables of the ride schema and a container that reads them.

Raw tables arrive as Parquet with dates still held as day-first text. Each is
read with an explicit schema, so a file with a drifted type fails loudly
instead of silently changing a report.
"""

from __future__ import annotations

from functools import cached_property, wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "fact_trips": _schema(
        ("trip_id", S), ("date", S), ("city_id", S), ("passenger_id", L),
        ("passenger_type", S), ("distance_travelled_km", I),
        ("fare_amount", T.DecimalType(12, 2)), ("passenger_rating", I),
        ("driver_rating", I), ("ingested_at", T.TimestampNTZType())),
    "dim_city": _schema(("city_id", S), ("city_name", S)),
    "dim_date": _schema(("date", S), ("start_of_month", S), ("month_name", S), ("day_type", S)),
    "fact_passenger_summary": _schema(
        ("month", S), ("city_id", S), ("new_passengers", L), ("repeat_passengers", L),
        ("total_passengers", L)),
    "dim_repeat_trip_distribution": _schema(
        ("month", S), ("city_id", S), ("trip_count", S), ("repeat_passenger_count", L)),
    "monthly_target_trips": _schema(("month", S), ("city_id", S), ("total_target_trips", I)),
    "monthly_target_new_passengers": _schema(
        ("month", S), ("city_id", S), ("target_new_passengers", I)),
    "city_target_passenger_rating": _schema(
        ("city_id", S), ("target_avg_passenger_rating", T.DoubleType())),
}

TABLE_NAMES = tuple(RAW_SCHEMAS)

# Feeds beside the catalogued tables: taximeter readings, and lines of CSV files of booked trips.
RAW_SCHEMAS |= {
    "trip_meter": _schema(("trip_id", S), ("city_id", S), ("pickup_at", T.TimestampNTZType()), ("duration_s", I)),
    "trip_csv_lines": _schema(("file_name", S), ("line_no", L), ("line", S)),
}

TRIP_COLUMNS = tuple(RAW_SCHEMAS["fact_trips"].fieldNames())

# Upper bound on rows for a table to be broadcast to every task. Dimension
# tables are bounded by cities x calendar days; the bound is proved by a
# bounded count before a broadcast hint is given.
BROADCAST_MAX_ROWS = 2_000_000


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` under ``folder``: ``<name>.parquet`` or ``<name>.csv``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema.

    ``fmt='csv'`` reads headed, comma-separated files, the form in which the
    tables are exported from the operational database; an empty field reads
    as NULL and a malformed value as NULL in its column, so one bad line
    never fails the load.
    """
    reader = spark.read.schema(RAW_SCHEMAS[name])
    if fmt == "csv":
        return (reader.option("header", True).option("mode", "PERMISSIVE")
                .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
                .csv(table_path(folder, name, fmt)))
    return reader.format(fmt).load(table_path(folder, name, fmt))


def read_parquet_if_present(spark: SparkSession, path: str,
                            schema: T.StructType | str) -> DataFrame:
    """The Parquet folder at ``path``, or an empty frame of ``schema`` before it is first written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when a bounded count proves ``df`` is small.

    The count stops after ``max_rows + 1`` rows, so it costs little even on a
    large input; beyond the bound the frame is returned unhinted and Spark
    falls back to a shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


# Keys of the trip-day rollup, and its measures: each a sum or a count whose
# totals over any coarser key are exact.
TRIP_DAY_KEYS = ("city_id", "date", "driver_rating", "passenger_type")


def _counted(name: str) -> Column:
    return F.col(name).isNotNull().cast("long")


def trip_measures(trips: DataFrame) -> DataFrame:
    """Trips with the rollup's columns, one row each: summing them gives the rollup's figures.

    ``rows`` is 1, the counts are 0 or 1 and the sums are the raw values, so
    a report aggregating this view does in one aggregation what it would do
    over the stored rollup; Catalyst prunes the columns it does not use.
    """
    return trips.select(
        *TRIP_DAY_KEYS, F.lit(1).cast("long").alias("rows"), _counted("trip_id").alias("trips"),
        F.col("fare_amount").alias("fare"), _counted("fare_amount").alias("fares"),
        F.col("distance_travelled_km").cast("long").alias("km"),
        _counted("distance_travelled_km").alias("kms"),
        F.col("passenger_rating").cast("long").alias("pr"), _counted("passenger_rating").alias("pn"),
        F.col("driver_rating").cast("long").alias("dr"), _counted("driver_rating").alias("dn"))


def trip_day_rollup(trips: DataFrame) -> DataFrame:
    """Trips reduced to one row per exact city id, date text, driver rating and app tag.

    Carries the row count, non-null trip ids, and the sum and non-null count
    of fare, distance and both ratings. Every trip report that needs only
    those figures aggregates this instead of raw trips; its size is bounded by
    cities x days x ratings x tags whatever the traffic.
    """
    return trips.groupBy(*TRIP_DAY_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.count("trip_id").alias("trips"),
        F.sum("fare_amount").alias("fare"), F.count("fare_amount").alias("fares"),
        F.sum("distance_travelled_km").alias("km"), F.count("distance_travelled_km").alias("kms"),
        F.sum("passenger_rating").alias("pr"), F.count("passenger_rating").alias("pn"),
        F.sum("driver_rating").alias("dr"), F.count("driver_rating").alias("dn"))


class Tables:
    """The raw tables of one folder, read lazily.

    ``trips`` is the only table that grows with traffic; the others are
    bounded by cities x calendar and are offered broadcast-ready through
    ``city_dim`` and ``calendar_dim`` once their size is proved.
    ``trip_days`` has the columns of the trip-day rollup: read from
    ``trip_days_path`` once ``with_trip_days`` has written it, so many reports
    share one scan of trips, and otherwise a per-trip view of the same
    columns, so a single report needs one aggregation only.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 trip_days_path: str | None = None):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.trip_days_path = trip_days_path

    @cached_property
    def trip_days(self) -> DataFrame:
        if self.trip_days_path:
            return self.spark.read.parquet(self.trip_days_path)
        return trip_measures(self.trips)

    def with_trip_days(self, path: str) -> "Tables":
        """Write the trip-day rollup to ``path`` and return tables that read it from there."""
        trip_day_rollup(self.trips).write.mode("overwrite").parquet(path)
        return Tables(self.spark, self.folder, self.fmt, path)

    @classmethod
    def of(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Tables":
        return cls(spark, folder, fmt)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    @property
    def trips(self) -> DataFrame:
        return self.raw("fact_trips")

    @property
    def meter(self) -> DataFrame:
        return self.raw("trip_meter")

    @property
    def city(self) -> DataFrame:
        return self.raw("dim_city")

    @property
    def calendar(self) -> DataFrame:
        return self.raw("dim_date")

    @property
    def summary(self) -> DataFrame:
        return self.raw("fact_passenger_summary")

    @property
    def dist(self) -> DataFrame:
        return self.raw("dim_repeat_trip_distribution")

    @property
    def trip_targets(self) -> DataFrame:
        return self.raw("monthly_target_trips")

    @property
    def new_passenger_targets(self) -> DataFrame:
        return self.raw("monthly_target_new_passengers")

    @property
    def rating_targets(self) -> DataFrame:
        return self.raw("city_target_passenger_rating")

    @cached_property
    def city_dim(self) -> DataFrame:
        """``dim_city``, broadcast-hinted once its size is proved."""
        return broadcast_if_bounded(self.city)

    @cached_property
    def calendar_dim(self) -> DataFrame:
        """``dim_date``, broadcast-hinted once its size is proved."""
        return broadcast_if_bounded(self.calendar)


def tables_job(fn):
    """Let a report taking ``Tables`` also be called as ``fn(spark, folder, ...)``.

    Reports are written against ``Tables``; scheduled jobs and the command line
    start from a session and the folder holding the raw tables.
    """

    @wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            folder, *rest = args
            return fn(Tables(source, folder), *rest, **kwargs)
        return fn(source, *args, **kwargs)

    return run
