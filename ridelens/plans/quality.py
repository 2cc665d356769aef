"""Data-quality jobs: key and value rules, orphans, duplicates and reconciliations.

Each rule report lists every rule, even at zero, so a dashboard can chart it
over time. Counts come from single aggregations with ``count_if``; keys are
checked with a partially aggregated ``groupBy`` on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import MICROS_PER_HOUR, lag_micros, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.functions.rules import CITY_ID_MAX_LENGTH, rating_out_of_range
from ridelens.operators.reshape import unpivot_fixed
from ridelens.plans.builders import build_passenger_summary
from ridelens.functions.sql import sql_day
from ridelens.plans.common import BUCKET_LABELS
from ridelens.sources.loaders import default_target
from ridelens.sources.tables import TRIP_COLUMNS, Tables, broadcast_if_bounded, tables_job


def _rule_rows(counts: DataFrame, rules: Sequence[str], table_name: str | None = None) -> DataFrame:
    """One (rule, violations) row per column of a one-row frame of counts."""
    rows = unpivot_fixed(counts, [], list(rules), "rule", "violations")
    if table_name is not None:
        rows = rows.select(F.lit(table_name).alias("table_name"), "rule", "violations")
    return rows


def _repeated(n: Column) -> Column:
    """Aggregate over per-key row counts: rows whose key occurs more than once."""
    return F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long")


def _rows_where(n: Column, condition: Column) -> Column:
    """Aggregate over per-key row counts: rows whose key satisfies ``condition``."""
    return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")


def _target_rules(df: DataFrame, table_name: str) -> DataFrame:
    """Key, date, not-null and length rules of a monthly target table.

    One ``groupBy`` on the key gives each key's row count; every rule is a
    sum over those counts, so the table is read once and no join is needed.
    """
    per_key = df.groupBy("month", "city_id").agg(F.count(F.lit(1)).alias("_n"))
    n, city = F.col("_n"), F.col("city_id")
    counts = per_key.agg(
        _repeated(n).alias("key_repeated"),
        _rows_where(n, parse_day("month").isNull()).alias("month_unparseable"),
        _rows_where(n, city.isNull()).alias("city_id_null"),
        _rows_where(n, F.length(city) > CITY_ID_MAX_LENGTH).alias("city_id_too_long"))
    return _rule_rows(counts, ["key_repeated", "month_unparseable", "city_id_null",
                               "city_id_too_long"], table_name)


@tables_job
def constraint_violations(tables: Tables) -> DataFrame:
    """Rows breaking each declared key, not-null, length and precision rule.

    Covers both monthly target tables, the rating targets and the trip key.
    A row breaking two rules counts under each.
    """
    per_city = (tables.rating_targets.groupBy("city_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count_if(rating_out_of_range(F.col("target_avg_passenger_rating")))
                     .alias("_out")))
    n, city = F.col("_n"), F.col("city_id")
    rating_counts = per_city.agg(
        _repeated(n).alias("key_repeated"),
        _rows_where(n, city.isNull()).alias("city_id_null"),
        _rows_where(n, F.length(city) > CITY_ID_MAX_LENGTH).alias("city_id_too_long"),
        F.coalesce(F.sum("_out"), F.lit(0)).alias("target_out_of_range"))
    per_trip = tables.trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("_n"))
    trip_id = F.col("trip_id")
    trip_counts = per_trip.agg(
        _rows_where(n, trip_id.isNotNull() & (n > 1)).alias("key_repeated"),
        _rows_where(n, trip_id.isNull()).alias("trip_id_null"))
    return (_target_rules(tables.trip_targets, "monthly_target_trips")
            .unionByName(_target_rules(tables.new_passenger_targets,
                                       "monthly_target_new_passengers"))
            .unionByName(_rule_rows(rating_counts, ["key_repeated", "city_id_null",
                                                    "city_id_too_long", "target_out_of_range"],
                                    "city_target_passenger_rating"))
            .unionByName(_rule_rows(trip_counts, ["key_repeated", "trip_id_null"], "fact_trips")))


@tables_job
def dedupe_trip_records(tables: Tables, target_dir: str | None = None) -> DataFrame:
    """Write one row per distinct trip record, all ten columns compared, NULLs equal.

    The de-duplication shuffles on a hash of every column, so rows spread
    evenly even when one city or passenger dominates. The table is
    overwritten at ``target_dir/fact_trips_unique`` and read back.
    """
    target = target_dir or default_target(tables.spark, tables.folder)
    path = f"{target}/fact_trips_unique"
    tables.trips.distinct().write.mode("overwrite").parquet(path)
    return tables.spark.read.schema(tables.trips.schema).parquet(path)


@tables_job
def trip_id_conflicts(tables: Tables) -> DataFrame:
    """Trip ids carried by records that differ: reused ids.

    ``records`` counts the id's rows, copies included; ``versions`` its
    distinct rows. Spark plans the distinct count in two shuffles: rows are
    first hashed on (id, whole row), which spreads even an id carried by a
    large share of all rows, and reduced to one partial count per id on each
    task before the shuffle on the id alone.
    """
    rest = [c for c in TRIP_COLUMNS if c != "trip_id"]
    return (tables.trips.filter(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.struct(*rest)).alias("versions"))
            .filter(F.col("versions") >= 2)
            .orderBy("trip_id"))


@tables_job
def orphan_city_ids(tables: Tables) -> DataFrame:
    """City ids used by fact and target tables that match no city, with their row counts.

    Ids compare exactly, case and white space included; a NULL id is reported
    as NULL. Each table is counted per id before the anti-join, so only one row
    per distinct id meets the dimension.
    """
    known = tables.city_dim.select("city_id")
    sources = ("fact_trips", "fact_passenger_summary", "dim_repeat_trip_distribution",
               "monthly_target_trips", "monthly_target_new_passengers",
               "city_target_passenger_rating")
    result = None
    for name in sources:
        per_id = (tables.raw(name).groupBy("city_id").agg(F.count(F.lit(1)).alias("rows"))
                  .join(known, "city_id", "left_anti")
                  .select(F.lit(name).alias("table_name"), "city_id", "rows"))
        result = per_id if result is None else result.unionByName(per_id)
    return result.orderBy("table_name", "city_id")


@tables_job
def duplicate_city_names(tables: Tables) -> DataFrame:
    """City names shared by several ids, and the NULL name; ids listed in ascending order."""
    return (tables.city.groupBy("city_name")
            .agg(F.count_distinct("city_id").alias("id_count"),
                 F.array_sort(F.collect_set("city_id")).alias("city_ids"))
            .filter((F.col("id_count") >= 2) | (F.col("city_name").isNull() & (F.col("id_count") >= 1)))
            .orderBy("city_name"))


TRIP_VALUE_RULES = ("trip_id_null", "date_unparseable", "date_outside_calendar", "city_unknown",
                    "city_not_canonical", "passenger_null", "fare_null", "fare_negative",
                    "fare_extreme", "distance_null", "distance_zero", "rating_out_of_range")

# A fare at or above this value is a stuck meter reading, not a real fare.
EXTREME_FARE = 99999.99


@tables_job
def trip_value_checks(tables: Tables) -> DataFrame:
    """Trip records breaking each value rule, every rule listed.

    The calendar and the city ids are broadcast (their size proved) and
    joined map-side, so the whole report is one pass and one aggregation.
    """
    day = parse_day("date")
    canonical = normalize_city_id("city_id")
    days = broadcast_if_bounded(
        tables.calendar.select(parse_day("date").alias("_day")).distinct()
        .withColumn("_in_calendar", F.lit(True)))
    cities = broadcast_if_bounded(
        tables.city.select(F.col("city_id").alias("_city"), F.lit(True).alias("_known")))
    trips = (tables.trips
             .withColumn("_parsed", day).withColumn("_canonical", canonical)
             .join(days, F.col("_parsed") == F.col("_day"), "left")
             .join(cities, F.col("_canonical") == F.col("_city"), "left"))
    fare, km = F.col("fare_amount"), F.col("distance_travelled_km")

    def out_of_range(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).between(1, 10)

    counts = trips.agg(
        F.count_if(F.col("trip_id").isNull()).alias("trip_id_null"),
        F.count_if(F.col("_parsed").isNull()).alias("date_unparseable"),
        F.count_if(F.col("_parsed").isNotNull() & F.col("_in_calendar").isNull())
        .alias("date_outside_calendar"),
        F.count_if(F.col("_known").isNull()).alias("city_unknown"),
        F.count_if(F.col("city_id") != F.col("_canonical")).alias("city_not_canonical"),
        F.count_if(F.col("passenger_id").isNull()).alias("passenger_null"),
        F.count_if(fare.isNull()).alias("fare_null"),
        F.count_if(fare < 0).alias("fare_negative"),
        F.count_if(fare >= F.lit(EXTREME_FARE).cast("decimal(12,2)")).alias("fare_extreme"),
        F.count_if(km.isNull()).alias("distance_null"),
        F.count_if(km == 0).alias("distance_zero"),
        F.count_if(out_of_range("passenger_rating") | out_of_range("driver_rating"))
        .alias("rating_out_of_range"))
    return _rule_rows(counts, TRIP_VALUE_RULES)


# Records arriving more than this long after midnight starting the trip day are late.
LATE_AFTER_HOURS = 48


@tables_job
def ingestion_lag_profile(tables: Tables) -> DataFrame:
    """Per trip day: records, late records (over 48 h), early records, and the largest lag."""
    day = parse_day("date")
    lag = lag_micros(F.col("ingested_at"), day)
    return (tables.trips.filter(day.isNotNull())
            .groupBy(day.alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(lag > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("late_records"),
                 F.count_if(lag < 0).alias("early_records"),
                 (F.max(lag) / F.lit(float(MICROS_PER_HOUR))).alias("max_lag_hours"))
            .orderBy("trip_date"))


@tables_job
def passenger_summary_reconciliation(tables: Tables) -> DataFrame:
    """City-months whose passenger totals or repeat buckets do not add up.

    Keys are the month text and city id from either table. A total must equal
    new + repeat; the nine known buckets must add up to the repeat count; a
    city-month needs all nine buckets and no stray label.
    """
    summary = (tables.summary.groupBy("month", "city_id")
               .agg(F.sum("new_passengers").alias("new_passengers"),
                    F.sum("repeat_passengers").alias("repeat_passengers"),
                    F.sum("total_passengers").alias("total_passengers")))
    label = F.col("trip_count")
    known = label.isin(*BUCKET_LABELS)
    buckets = (tables.dist.groupBy("month", "city_id")
               .agg(F.sum(F.when(known, F.col("repeat_passenger_count"))).alias("bucket_sum"),
                    F.count_distinct(F.when(known, label)).alias("bucket_labels"),
                    F.count_if(~known | label.isNull()).alias("_stray")))
    both = summary.join(buckets, ["month", "city_id"], "full")
    new, rep, tot = (F.col(c) for c in ("new_passengers", "repeat_passengers", "total_passengers"))
    bucket_sum = F.col("bucket_sum")
    return (both
            .withColumn("bucket_labels", F.coalesce("bucket_labels", F.lit(0).cast("long")))
            .withColumn("total_mismatch", F.coalesce(tot != new + rep, F.lit(True)))
            .withColumn("bucket_mismatch", F.coalesce(bucket_sum != rep, F.lit(True)))
            .withColumn("incomplete", (F.col("bucket_labels") < 9)
                        | (F.coalesce("_stray", F.lit(0)) > 0))
            .filter(F.col("total_mismatch") | F.col("bucket_mismatch") | F.col("incomplete"))
            .select("month", "city_id", "new_passengers", "repeat_passengers", "total_passengers",
                    "bucket_sum", "bucket_labels", "total_mismatch", "bucket_mismatch",
                    "incomplete")
            .orderBy("month", "city_id"))


@tables_job
def summary_vs_trips_reconciliation(tables: Tables) -> DataFrame:
    """The shipped passenger summary against the one built from trips, per city-month."""
    built = build_passenger_summary(tables).select(
        "month", "city_id", F.col("total_passengers").alias("built_total"),
        F.col("repeat_passengers").alias("built_repeat"))
    month = parse_day("month")
    shipped = (tables.summary.filter(month.isNotNull())
               .groupBy(month.alias("month"), "city_id")
               .agg(F.sum("total_passengers").alias("shipped_total"),
                    F.sum("repeat_passengers").alias("shipped_repeat")))
    return (built.join(shipped, ["month", "city_id"], "full")
            .withColumn("total_diff", F.col("built_total") - F.col("shipped_total"))
            .withColumn("repeat_diff", F.col("built_repeat") - F.col("shipped_repeat"))
            .select("month", "city_id", "built_total", "shipped_total", "total_diff",
                    "built_repeat", "shipped_repeat", "repeat_diff")
            .orderBy("month", "city_id"))


# SQL statements of the checks above, over the raw tables.

def _sql_rule_rows(table: str, source: str, rules: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations "
        f"FROM {source}" for rule, cond in rules.items())


def _sql_target_rules(table: str) -> str:
    keyed = f"(SELECT *, count(*) OVER (PARTITION BY month, city_id) AS _n FROM {table})"
    return _sql_rule_rows(table, keyed, {
        "key_repeated": "_n > 1",
        "month_unparseable": f"{sql_day('month')} IS NULL",
        "city_id_null": "city_id IS NULL",
        "city_id_too_long": f"length(city_id) > {CITY_ID_MAX_LENGTH}"})


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _sql_target_rules("monthly_target_trips"),
    _sql_target_rules("monthly_target_new_passengers"),
    _sql_rule_rows(
        "city_target_passenger_rating",
        "(SELECT *, count(*) OVER (PARTITION BY city_id) AS _n FROM city_target_passenger_rating)",
        {"key_repeated": "_n > 1", "city_id_null": "city_id IS NULL",
         "city_id_too_long": f"length(city_id) > {CITY_ID_MAX_LENGTH}",
         "target_out_of_range": "target_avg_passenger_rating IS NOT NULL "
                                "AND abs(round(target_avg_passenger_rating, 2)) >= 10"}),
    _sql_rule_rows(
        "fact_trips", "(SELECT *, count(*) OVER (PARTITION BY trip_id) AS _n FROM fact_trips)",
        {"key_repeated": "trip_id IS NOT NULL AND _n > 1", "trip_id_null": "trip_id IS NULL"}),
])

DEDUPE_TRIP_RECORDS_SQL = "SELECT DISTINCT * FROM fact_trips"

_ALL_TRIP_COLUMNS = ", ".join(TRIP_COLUMNS)

TRIP_ID_CONFLICTS_SQL = f"""
WITH versions AS (
  SELECT trip_id, count(*) AS copies FROM fact_trips WHERE trip_id IS NOT NULL
  GROUP BY {_ALL_TRIP_COLUMNS})
SELECT trip_id, CAST(sum(copies) AS BIGINT) AS records, count(*) AS versions
FROM versions GROUP BY trip_id HAVING count(*) >= 2 ORDER BY trip_id
"""

_SQL_LABELS = ", ".join(f"'{b}'" for b in BUCKET_LABELS)

PASSENGER_SUMMARY_RECONCILIATION_SQL = f"""
WITH summary AS (
  SELECT month, city_id, sum(new_passengers) AS new_passengers,
         sum(repeat_passengers) AS repeat_passengers, sum(total_passengers) AS total_passengers
  FROM fact_passenger_summary GROUP BY 1, 2),
buckets AS (
  SELECT month, city_id,
         sum(repeat_passenger_count) FILTER (WHERE trip_count IN ({_SQL_LABELS})) AS bucket_sum,
         count(DISTINCT trip_count) FILTER (WHERE trip_count IN ({_SQL_LABELS})) AS bucket_labels,
         count(*) FILTER (WHERE trip_count IS NULL OR trip_count NOT IN ({_SQL_LABELS})) AS stray
  FROM dim_repeat_trip_distribution GROUP BY 1, 2),
flagged AS (
  SELECT month, city_id, CAST(new_passengers AS BIGINT) AS new_passengers,
         CAST(repeat_passengers AS BIGINT) AS repeat_passengers,
         CAST(total_passengers AS BIGINT) AS total_passengers,
         CAST(bucket_sum AS BIGINT) AS bucket_sum, coalesce(bucket_labels, 0) AS bucket_labels,
         coalesce(total_passengers <> new_passengers + repeat_passengers, TRUE) AS total_mismatch,
         coalesce(bucket_sum <> repeat_passengers, TRUE) AS bucket_mismatch,
         coalesce(bucket_labels, 0) < 9 OR coalesce(stray, 0) > 0 AS incomplete
  FROM summary FULL JOIN buckets USING (month, city_id))
SELECT * FROM flagged WHERE total_mismatch OR bucket_mismatch OR incomplete
ORDER BY month, city_id
"""

_SQL_CANONICAL = r"upper(regexp_replace(city_id, '^\s+|\s+$', '', 'g'))"

SUMMARY_VS_TRIPS_RECONCILIATION_SQL = f"""
WITH counts AS (
  SELECT date_trunc('month', {sql_day('date')})::DATE AS month, {_SQL_CANONICAL} AS city_id,
         passenger_id, count(*) AS trips
  FROM (SELECT DISTINCT * FROM fact_trips)
  WHERE passenger_id IS NOT NULL AND {sql_day('date')} IS NOT NULL GROUP BY 1, 2, 3),
built AS (
  SELECT month, city_id, count(*) AS built_total,
         count(*) FILTER (WHERE trips >= 2) AS built_repeat
  FROM counts GROUP BY 1, 2),
shipped AS (
  SELECT {sql_day('month')} AS month, city_id,
         CAST(sum(total_passengers) AS BIGINT) AS shipped_total,
         CAST(sum(repeat_passengers) AS BIGINT) AS shipped_repeat
  FROM fact_passenger_summary WHERE {sql_day('month')} IS NOT NULL GROUP BY 1, 2)
SELECT month, city_id, built_total, shipped_total, built_total - shipped_total AS total_diff,
       built_repeat, shipped_repeat, built_repeat - shipped_repeat AS repeat_diff
FROM built FULL JOIN shipped USING (month, city_id)
ORDER BY month, city_id
"""

ORPHAN_CITY_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, city_id, count(*) AS rows FROM {name} "
    f"WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM dim_city) GROUP BY city_id"
    for name in ("fact_trips", "fact_passenger_summary", "dim_repeat_trip_distribution",
                 "monthly_target_trips", "monthly_target_new_passengers",
                 "city_target_passenger_rating"))

DUPLICATE_CITY_NAMES_SQL = """
SELECT city_name, count(DISTINCT city_id) AS id_count,
       list_sort(list(DISTINCT city_id)) AS city_ids
FROM dim_city GROUP BY city_name
HAVING count(DISTINCT city_id) >= 2 OR (city_name IS NULL AND count(DISTINCT city_id) >= 1)
ORDER BY city_name
"""

_RATING_OFF = "({c} IS NOT NULL AND {c} NOT BETWEEN 1 AND 10)"

TRIP_VALUE_CHECKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM checked"
    for rule, cond in {
        "trip_id_null": "trip_id IS NULL",
        "date_unparseable": "_day IS NULL",
        "date_outside_calendar":
            f"_day IS NOT NULL AND _day NOT IN (SELECT {sql_day('date')} FROM dim_date "
            f"WHERE {sql_day('date')} IS NOT NULL)",
        "city_unknown": "_canonical NOT IN (SELECT city_id FROM dim_city)",
        "city_not_canonical": "city_id <> _canonical",
        "passenger_null": "passenger_id IS NULL",
        "fare_null": "fare_amount IS NULL",
        "fare_negative": "fare_amount < 0",
        "fare_extreme": f"fare_amount >= {EXTREME_FARE}",
        "distance_null": "distance_travelled_km IS NULL",
        "distance_zero": "distance_travelled_km = 0",
        "rating_out_of_range": _RATING_OFF.format(c="passenger_rating") + " OR "
                               + _RATING_OFF.format(c="driver_rating"),
    }.items()).replace(
    "FROM checked",
    f"FROM (SELECT *, {sql_day('date')} AS _day, {_SQL_CANONICAL} AS _canonical FROM fact_trips) checked")

INGESTION_LAG_PROFILE_SQL = f"""
WITH lags AS (
  SELECT {sql_day('date')} AS trip_date,
         date_diff('microsecond', CAST({sql_day('date')} AS TIMESTAMP), ingested_at) AS lag
  FROM fact_trips WHERE {sql_day('date')} IS NOT NULL)
SELECT trip_date, count(*) AS records,
       count(*) FILTER (WHERE lag > {LATE_AFTER_HOURS} * {MICROS_PER_HOUR}) AS late_records,
       count(*) FILTER (WHERE lag < 0) AS early_records,
       max(lag) / {float(MICROS_PER_HOUR)} AS max_lag_hours
FROM lags GROUP BY trip_date ORDER BY trip_date
"""
