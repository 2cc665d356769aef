"""Keep the passenger summary and the repeat distribution up to date with arriving trip records.

What is stored beside the two tables are trips per passenger and city-month, one folder per window of
arrival. Copies of a record share their arrival, so these counts add up over windows, and a window costs
its own records plus the counts of the months that it touches. A window is written again as a whole until
it is committed, so a stop neither skips nor repeats one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.sql import sql_canonical_city, sql_day
from ridelens.plans.builders import passenger_trip_counts, repeat_histogram, summarize_passengers
from ridelens.sources.increments import MANIFEST_SCHEMA, _arrived, _as_timestamp, _window_id, committed_windows
from ridelens.sources.loaders import default_target
from ridelens.sources.tables import broadcast_if_bounded, read_parquet_if_present, read_raw

COUNTS = "city_id string, passenger_id bigint, trips bigint, load_window string, month date"


def _counts(spark: SparkSession, target: str, until: dt.datetime) -> DataFrame:
    stored = read_parquet_if_present(spark, f"{target}/passenger_trips", COUNTS)
    return stored.filter(F.col("load_window") <= _window_id(until))


def _add_window(spark: SparkSession, source_dir: str, target: str, since: dt.datetime | None, until: dt.datetime) -> None:
    """Count the records that arrived in (since, until] and rewrite both tables for the months they touch."""
    window = _window_id(until)

    def write(table: DataFrame, name: str, *partitions: str) -> None:
        mode = "dynamic" if since else "static"  # the first window replaces whatever was there
        (table.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partitions)
         .parquet(f"{target}/{name}"))

    arrived = _arrived(read_raw(spark, source_dir, "fact_trips"), since, until)
    write(passenger_trip_counts(arrived).withColumn("load_window", F.lit(window)), "passenger_trips", "load_window", "month")
    counts = _counts(spark, target, until)
    touched = broadcast_if_bounded(counts.filter(F.col("load_window") == window).select("month").distinct())
    totals = (counts.join(touched, "month", "left_semi").groupBy("month", "city_id", "passenger_id")
              .agg(F.sum("trips").alias("trips")))
    write(summarize_passengers(totals), "passenger_summary", "month")
    write(repeat_histogram(totals), "repeat_distribution", "month")
    commit = spark.createDataFrame([(window, since, until, dt.datetime.now(dt.timezone.utc))], MANIFEST_SCHEMA)
    commit.write.mode("append" if since else "overwrite").parquet(f"{target}/_windows")


def refresh_passenger_tables(spark: SparkSession, source_dir: str, since="2024-12-01", until="2025-01-01",
                             target_dir: str | None = None) -> DataFrame:
    """Bring both stored tables from the records of `since` to those of `until`; return what changed.

    Tables that end before `since` are brought there first. If they end elsewhere, they are built anew.
    A rerun changes nothing and returns the same. One row per month and city whose passengers or repeat
    buckets differ, with the counts before and after.
    """
    target = target_dir or f"{default_target(spark, source_dir)}/passenger_tables"
    since, until = _as_timestamp(since), _as_timestamp(until)
    ends = sorted(r["until"] for r in committed_windows(spark, target).select("until").distinct().collect())
    if not ends or ends[-1] < since:
        steps = [(ends[-1] if ends else None, since), (since, until)]
    elif ends[-1] == since:
        steps = [(since, until)]
    elif since in ends and until in ends:
        steps = []
    else:
        steps = [(None, since), (since, until)]
    for step in steps:
        _add_window(spark, source_dir, target, *step)
    return _changes(_counts(spark, target, until), since)


def _changes(counts: DataFrame, since: dt.datetime) -> DataFrame:
    new = F.col("load_window") > _window_id(since)
    touched = broadcast_if_bounded(counts.filter(new).select("month", "city_id").distinct())
    riders = (counts.join(touched, ["month", "city_id"], "left_semi").groupBy("month", "city_id", "passenger_id")
              .agg(F.coalesce(F.sum(F.when(~new, F.col("trips"))), F.lit(0)).alias("before"), F.sum("trips").alias("after")))
    figures = {f"{when}_{k}": F.count_if(F.least(when, F.lit(10)) == k) for when in ("before", "after") for k in range(1, 11)}
    months = riders.groupBy("month", "city_id").agg(*[n.alias(name) for name, n in figures.items()])
    differs = F.array(*[f"before_{k}" for k in range(1, 11)]) != F.array(*[f"after_{k}" for k in range(1, 11)])

    def repeats(when: str):
        return sum((F.col(f"{when}_{k}") for k in range(3, 11)), F.col(f"{when}_2"))

    return months.filter(differs).select(
        "month", "city_id", F.col("before_1").alias("previous_new"), repeats("before").alias("previous_repeat"),
        F.col("after_1").alias("new_passengers"), repeats("after").alias("repeat_passengers"),
        (F.col("after_1") + repeats("after")).alias("total_passengers"))


def _sql_state(until: str) -> str:
    return f"""
SELECT month, city_id, count(*) FILTER (WHERE n = 1) AS once, count(*) FILTER (WHERE n > 1) AS more,
       list_sort(list(least(n, 10))) AS spread
FROM (SELECT date_trunc('month', {sql_day('date')})::DATE AS month, {sql_canonical_city()} AS city_id, passenger_id, count(*) AS n
      FROM (SELECT DISTINCT * FROM fact_trips WHERE ingested_at <= TIMESTAMP '{until}')
      WHERE passenger_id IS NOT NULL AND {sql_day('date')} IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2"""


REFRESH_PASSENGER_TABLES_SQL = f"""
WITH b AS ({_sql_state('2024-12-01')}), a AS ({_sql_state('2025-01-01')})
SELECT a.month, a.city_id, coalesce(b.once, 0) AS previous_new, coalesce(b.more, 0) AS previous_repeat,
       a.once AS new_passengers, a.more AS repeat_passengers, a.once + a.more AS total_passengers
FROM a LEFT JOIN b USING (month, city_id) WHERE a.spread IS DISTINCT FROM b.spread
"""
