"""Loaders: raw tables into typed tables, with a quarantine for rows that fail.

Each loader reads its raw table once with an explicit schema, tags every row
with the first rule it breaks (``reject_reason``, NULL when it breaks none)
and writes all rows in a single pass into one dataset partitioned by
``outcome``: ``outcome=accepted`` is the typed table and ``outcome=rejected``
the quarantine, which keeps the raw text of every parsed column beside the
reason. One pass matters for trips, the table that grows with traffic: a
second scan only to find the few rejected rows would double the read.

Writes overwrite the whole dataset, so the table is dropped and recreated on
every run and a rerun after a stop leaves the same rows, never duplicates.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.dates import parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.functions.rules import CITY_ID_MAX_LENGTH, CITY_ID_PATTERN, rating_out_of_range
from ridelens.functions.sql import sql_canonical_city, sql_day
from ridelens.session import work_dir
from ridelens.sources.tables import broadcast_if_bounded, read_raw

ACCEPTED, REJECTED = "accepted", "rejected"

TYPED_TRIP_COLUMNS = ("trip_id", "date", "city_id", "passenger_id", "passenger_type",
                      "distance_km", "fare_amount", "passenger_rating", "driver_rating",
                      "ingested_at")


def default_target(spark: SparkSession, source_dir: str) -> str:
    """Folder for the typed tables loaded from ``source_dir``, under the shared work folder.

    Keyed by the source's absolute path, so loads of different sources never mix. A path with a
    scheme is absolute as it stands.
    """
    path = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    key = hashlib.sha1(path.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tables/{key}"


def outcome_of(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))


def write_split(annotated: DataFrame, path: str) -> T.StructType:
    """Overwrite ``path`` with ``annotated`` partitioned by outcome; returns the stored schema."""
    stored = annotated.withColumn("outcome", outcome_of(F.col("reject_reason")))
    stored.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return stored.schema


def read_typed(spark: SparkSession, path: str, schema: T.StructType,
               columns: tuple[str, ...] | list[str]) -> DataFrame:
    """The accepted rows of a split dataset; the outcome filter prunes the other folder."""
    return (spark.read.schema(schema).parquet(path)
            .filter(F.col("outcome") == ACCEPTED).select(*columns))


def first_broken(*rules: tuple[Column, str]) -> Column:
    """The name of the first rule whose condition holds, NULL when none does."""
    reason = None
    for broken, name in rules:
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return reason


def _raw_if_rejected(reason: Column, name: str) -> Column:
    """The raw text of a parsed column, kept only on rejected rows."""
    return F.when(reason.isNotNull(), F.col(name)).alias(f"source_{name}")


def annotate_trips(trips: DataFrame, cities: DataFrame) -> DataFrame:
    """Typed trip columns plus the reason a row is rejected.

    A row needs a parseable date and a city id that, trimmed and upper-cased,
    is a dimension id. The dimension is broadcast once its size is proved, so
    the lookup is a map-side join with no shuffle of trips.
    """
    known = broadcast_if_bounded(cities.select(F.col("city_id").alias("_known")).distinct())
    day, city = parse_day("date"), normalize_city_id("city_id")
    joined = (trips.withColumn("_day", day).withColumn("_city", city)
              .join(known, F.col("_city") == F.col("_known"), "left"))
    reason = first_broken((F.col("_day").isNull(), "date_unparseable"),
                          (F.col("_known").isNull(), "city_unknown"))
    return joined.select(
        "trip_id", F.col("_day").alias("date"), F.col("_city").alias("city_id"),
        "passenger_id", "passenger_type",
        F.col("distance_travelled_km").cast("decimal(12,2)").alias("distance_km"),
        "fare_amount", "passenger_rating", "driver_rating", "ingested_at",
        _raw_if_rejected(reason, "date"), _raw_if_rejected(reason, "city_id"),
        reason.alias("reject_reason"))


def _load(spark: SparkSession, annotated: DataFrame, path: str, columns) -> DataFrame:
    schema = write_split(annotated, path)
    return read_typed(spark, path, schema, columns)


def load_trips(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load raw trips into the typed trip table; returns the accepted rows.

    Repeated records stay repeated: removing them is a separate, explicit job.
    """
    target = target_dir or default_target(spark, source_dir)
    annotated = annotate_trips(read_raw(spark, source_dir, "fact_trips"),
                               read_raw(spark, source_dir, "dim_city"))
    return _load(spark, annotated, f"{target}/fact_trips", TYPED_TRIP_COLUMNS)


def load_city(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the city dimension, rejecting ids that are not two capitals and two digits."""
    target = target_dir or default_target(spark, source_dir)
    raw = read_raw(spark, source_dir, "dim_city")
    city = F.col("city_id")
    reason = first_broken((city.isNull() | ~city.rlike(CITY_ID_PATTERN), "city_id_malformed"))
    annotated = raw.select("city_id", "city_name", reason.alias("reject_reason"))
    return _load(spark, annotated, f"{target}/dim_city", ("city_id", "city_name"))


def load_calendar(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the day calendar with both day-first text columns parsed into dates."""
    target = target_dir or default_target(spark, source_dir)
    raw = read_raw(spark, source_dir, "dim_date")
    reason = first_broken((parse_day("date").isNull(), "date_unparseable"))
    annotated = raw.select(parse_day("date").alias("date"),
                           parse_day("start_of_month").alias("start_of_month"),
                           "month_name", "day_type",
                           _raw_if_rejected(reason, "date"),
                           _raw_if_rejected(reason, "start_of_month"),
                           reason.alias("reject_reason"))
    return _load(spark, annotated, f"{target}/dim_date",
                 ("date", "start_of_month", "month_name", "day_type"))


def _monthly(raw: DataFrame, columns: list[str]) -> DataFrame:
    """A monthly table with ``month`` parsed; rows whose month does not parse are rejected."""
    reason = first_broken((parse_day("month").isNull(), "month_unparseable"))
    return raw.select(parse_day("month").alias("month"), *columns,
                      _raw_if_rejected(reason, "month"), reason.alias("reject_reason"))


def load_passenger_summary(spark: SparkSession, source_dir: str,
                           target_dir: str | None = None) -> DataFrame:
    """Load the monthly passenger counts; totals that do not add up are kept unchanged."""
    target = target_dir or default_target(spark, source_dir)
    columns = ["city_id", "new_passengers", "repeat_passengers", "total_passengers"]
    annotated = _monthly(read_raw(spark, source_dir, "fact_passenger_summary"), columns)
    return _load(spark, annotated, f"{target}/fact_passenger_summary", ["month", *columns])


def load_repeat_distribution(spark: SparkSession, source_dir: str,
                             target_dir: str | None = None) -> DataFrame:
    """Load the repeat-trip histogram; stray bucket labels are kept as given."""
    target = target_dir or default_target(spark, source_dir)
    columns = ["city_id", "trip_count", "repeat_passenger_count"]
    annotated = _monthly(read_raw(spark, source_dir, "dim_repeat_trip_distribution"), columns)
    return _load(spark, annotated, f"{target}/dim_repeat_trip_distribution", ["month", *columns])


def _key_repeated(*key: str) -> Column:
    """True on every row whose key occurs more than once; NULL keys compare as values."""
    return F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1


def _city_rules(city: Column) -> list[tuple[Column, str]]:
    return [(city.isNull(), "city_id_null"),
            (F.length(city) > CITY_ID_MAX_LENGTH, "city_id_too_long")]


def _monthly_target(raw: DataFrame, target: str, table: str, value: str) -> DataFrame:
    """A monthly target table under its declared rules; every row of a repeated key is rejected.

    The month is text or, from a database, a date. The key count is a window over the key: the table
    is bounded by cities x months, so the one shuffle it costs is small.
    """
    typed = isinstance(raw.schema["month"].dataType, T.DateType)
    raw = raw.withColumn("_month", F.col("month") if typed else parse_day("month"))
    reason = first_broken((F.col("_month").isNull(), "month_unparseable"),
                          *_city_rules(F.col("city_id")),
                          (_key_repeated("_month", "city_id"), "key_repeated"))
    annotated = raw.select(F.col("_month").alias("month"), "city_id", value,
                           _raw_if_rejected(reason, "month"), reason.alias("reject_reason"))
    return _load(raw.sparkSession, annotated, f"{target}/{table}", ("month", "city_id", value))


def load_trip_targets(spark: SparkSession, source_dir: str,
                      target_dir: str | None = None) -> DataFrame:
    """Replace the monthly trip-target table, keeping only rows that keep every rule."""
    return _monthly_target(read_raw(spark, source_dir, "monthly_target_trips"),
                           target_dir or default_target(spark, source_dir), "monthly_target_trips",
                           "total_target_trips")


def load_new_passenger_targets(spark: SparkSession, source_dir: str,
                               target_dir: str | None = None) -> DataFrame:
    """Replace the monthly new-passenger target table, keeping only rows that keep every rule."""
    return _monthly_target(read_raw(spark, source_dir, "monthly_target_new_passengers"),
                           target_dir or default_target(spark, source_dir), "monthly_target_new_passengers",
                           "target_new_passengers")


def load_rating_targets(spark: SparkSession, source_dir: str,
                        target_dir: str | None = None) -> DataFrame:
    """Replace the rating-target table; targets are rounded to two places as decimal(3,2).

    A target is allowed when NULL or, rounded half away from zero to two
    places, strictly between -10 and 10.
    """
    return _rating_target(read_raw(spark, source_dir, "city_target_passenger_rating"),
                          target_dir or default_target(spark, source_dir))


def _rating_target(raw: DataFrame, target: str) -> DataFrame:
    rating = F.col("target_avg_passenger_rating")
    rounded = F.round(rating, 2)
    reason = first_broken(*_city_rules(F.col("city_id")),
                          (_key_repeated("city_id"), "key_repeated"),
                          (rating_out_of_range(rating), "target_out_of_range"))
    annotated = raw.select(
        "city_id",
        F.when(reason.isNull(), rounded.cast("decimal(3,2)")).alias("target_avg_passenger_rating"),
        F.when(reason.isNotNull(), rating).alias("source_target_avg_passenger_rating"),
        reason.alias("reject_reason"))
    return _load(raw.sparkSession, annotated, f"{target}/city_target_passenger_rating",
                 ("city_id", "target_avg_passenger_rating"))


def load_target_tables(trips: DataFrame, new_passengers: DataFrame, ratings: DataFrame, target_dir: str) -> DataFrame:
    """Replace all three target tables from frames, such as JDBC reads, whose months may be real dates.

    Returns the accepted rows of all three: table_name, month (null for ratings), city_id, target.
    """
    loaded = {
        "monthly_target_trips": _monthly_target(trips, target_dir, "monthly_target_trips", "total_target_trips"),
        "monthly_target_new_passengers": _monthly_target(
            new_passengers, target_dir, "monthly_target_new_passengers", "target_new_passengers"),
        "city_target_passenger_rating": _rating_target(ratings, target_dir).withColumn("month", F.lit(None).cast("date")),
    }
    rows = [table.select(F.lit(name).alias("table_name"), "month", "city_id",
                         F.col(next(c for c in table.columns if "target" in c)).cast("decimal(12,2)").alias("target"))
            for name, table in loaded.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


# Columns of a CSV file of trips, by their header: name and type in the typed trip table.
CSV_TRIP_COLUMNS = {
    "trip_id": ("trip_id", "string"), "date": ("date", "date"), "city_id": ("city_id", "string"),
    "passenger_id": ("passenger_id", "bigint"), "passenger_type": ("passenger_type", "string"),
    "distance_travelled(km)": ("distance_km", "decimal(12,2)"), "fare_amount": ("fare_amount", "decimal(12,2)"),
    "passenger_rating": ("passenger_rating", "int"), "driver_rating": ("driver_rating", "int"),
}
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _exact_number(text: Column, kind: str) -> Column:
    """Plain decimal text as a number of type `kind`; null unless the type holds it exactly."""
    short = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    places = F.length(F.regexp_extract(short, r"\.([0-9]+)$", 1))
    return F.when(text.rlike(PLAIN_NUMBER) & (places <= (2 if "," in kind else 0)), short.try_cast(kind))


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def load_trip_csv(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load trips from the lines of headed CSV files; returns the accepted rows.

    The lines are a table of file_name, line_no (1 is the header) and line. A line needs all fields,
    a readable date, a known city, and numbers that their columns hold exactly; no malformed value
    becomes null. Other lines go to the quarantine with their text, place and reason.
    """
    target = target_dir or default_target(spark, source_dir)
    lines = read_raw(spark, source_dir, "trip_csv_lines").withColumn("_text", _trimmed(F.col("line")))
    header = lines.filter("line_no = 1").select("_text").first()
    names = [n.strip().strip('"') for n in header[0].split(",")] if header else list(CSV_TRIP_COLUMNS)
    if set(names) != set(CSV_TRIP_COLUMNS):
        raise ValueError(f"unexpected header: {names}")
    schema = ", ".join(f"`{n}` string" for n in [*names, "_malformed"])
    options = {"columnNameOfCorruptRecord": "_malformed", "escape": '"', "ignoreLeadingWhiteSpace": "true",
               "ignoreTrailingWhiteSpace": "true"}
    known = broadcast_if_bounded(read_raw(spark, source_dir, "dim_city").select(F.col("city_id").alias("_known")).distinct())
    parsed = lines.filter("line_no > 1 AND _text <> ''").withColumn("_row", F.from_csv("_text", schema, options))
    texts = {n: F.nullif(_trimmed(F.col("_row")[n]), F.lit("")) for n in names}
    parsed = parsed.select("file_name", "line_no", "line", F.col("_row")["_malformed"].alias("_malformed"),
                           *[texts[n].alias(f"_{CSV_TRIP_COLUMNS[n][0]}") for n in names])
    typed, rules = [], []
    for column, kind in CSV_TRIP_COLUMNS.values():
        text = F.col(f"_{column}")
        value = {"date": parse_day(text), "string": F.upper(text) if column == "city_id" else text}.get(kind)
        if value is None:
            value = _exact_number(text, kind)
            rules.append((text.isNotNull() & F.col(column).isNull(), f"{column}_malformed"))
        typed.append(value.alias(column))
    # Values first and the reason after them, so that no text is parsed again for the rules or the quarantine.
    joined = parsed.join(known, F.upper("_city_id") == F.col("_known"), "left").select("*", *typed)
    reason = first_broken((F.col("_malformed").isNotNull(), "field_count"),
                          (F.col("date").isNull(), "date_unparseable"),
                          (F.col("_known").isNull(), "city_unknown"), *rules)
    columns = [c for c, _ in CSV_TRIP_COLUMNS.values()]
    annotated = joined.select(*columns, "file_name", "line_no", _raw_if_rejected(reason, "line"), reason.alias("reject_reason"))
    return _load(spark, annotated, f"{target}/trip_csv", columns)


def quarantine(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """The rejected rows of a loaded table, each with its ``reject_reason``."""
    path = f"{target_dir}/{table}"
    return spark.read.parquet(path).filter(F.col("outcome") == REJECTED).drop("outcome")


# SQL statements of the loads above: the rows each typed table receives.

LOAD_TRIPS_SQL = f"""
SELECT trip_id, {sql_day('date')} AS date, {sql_canonical_city()} AS city_id, passenger_id,
       passenger_type, CAST(distance_travelled_km AS DECIMAL(12,2)) AS distance_km, fare_amount,
       passenger_rating, driver_rating, ingested_at
FROM fact_trips
WHERE {sql_day('date')} IS NOT NULL AND {sql_canonical_city()} IN (SELECT city_id FROM dim_city)
"""

LOAD_CITY_SQL = """
SELECT city_id, city_name FROM dim_city WHERE regexp_full_match(city_id, '[A-Z]{2}[0-9]{2}')
"""

LOAD_CALENDAR_SQL = f"""
SELECT {sql_day('date')} AS date, {sql_day('start_of_month')} AS start_of_month, month_name,
       day_type
FROM dim_date WHERE {sql_day('date')} IS NOT NULL
"""

LOAD_PASSENGER_SUMMARY_SQL = f"""
SELECT {sql_day('month')} AS month, city_id, new_passengers, repeat_passengers, total_passengers
FROM fact_passenger_summary WHERE {sql_day('month')} IS NOT NULL
"""

LOAD_REPEAT_DISTRIBUTION_SQL = f"""
SELECT {sql_day('month')} AS month, city_id, trip_count, repeat_passenger_count
FROM dim_repeat_trip_distribution WHERE {sql_day('month')} IS NOT NULL
"""


def _sql_monthly_target(table: str, value: str) -> str:
    return f"""
SELECT month, city_id, {value}
FROM (SELECT {sql_day('month')} AS month, city_id, {value},
             count(*) OVER (PARTITION BY {sql_day('month')}, city_id) AS n
      FROM {table})
WHERE month IS NOT NULL AND city_id IS NOT NULL AND length(city_id) <= {CITY_ID_MAX_LENGTH}
  AND n = 1
"""


LOAD_TRIP_TARGETS_SQL = _sql_monthly_target("monthly_target_trips", "total_target_trips")

LOAD_NEW_PASSENGER_TARGETS_SQL = _sql_monthly_target("monthly_target_new_passengers",
                                                     "target_new_passengers")

LOAD_RATING_TARGETS_SQL = f"""
SELECT city_id, CAST(round(target_avg_passenger_rating, 2) AS DECIMAL(3,2))
         AS target_avg_passenger_rating
FROM (SELECT *, count(*) OVER (PARTITION BY city_id) AS n FROM city_target_passenger_rating)
WHERE city_id IS NOT NULL AND length(city_id) <= {CITY_ID_MAX_LENGTH} AND n = 1
  AND (target_avg_passenger_rating IS NULL OR abs(round(target_avg_passenger_rating, 2)) < 10)
"""
