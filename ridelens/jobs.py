"""Run every report for one reference day and write each to its own folder.

    python -m ridelens.jobs SOURCE_DIR OUTPUT_DIR [--as-of YYYY-MM-DD]

Trips are scanned once: the trip-day rollup (sums and counts per city, day,
driver rating and app tag) is written to the shared work folder first, and
every trip report aggregates that small table instead of the raw trips.

Reports whose figures look back from a reference day (the six-month cutoff)
receive ``as_of``; without it they use the calendar's last day, so a rerun
gives the same output. Each report overwrites its folder, so a rerun after a
stop replaces partial output.
"""

from __future__ import annotations

import argparse
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.dates import parse_day
from ridelens.plans import demand, fares, passengers, targets
from ridelens.session import build_session, work_dir
from ridelens.sources.loaders import default_target
from ridelens.sources.tables import Tables

# Reports of the operational dashboard, by output folder name.
REPORTS = {
    "city_fare_trip_summary": fares.city_fare_trip_summary,
    "fare_extreme_cities": fares.fare_extreme_cities,
    "highest_revenue_month": fares.highest_revenue_month,
    "highest_revenue_by_trip_month": fares.highest_revenue_by_trip_month,
    "monthly_revenue": fares.monthly_revenue,
    "monthly_revenue_by_year": fares.monthly_revenue_by_year,
    "weekend_weekday_trips": demand.weekend_weekday_trips,
    "city_travel_profile": demand.city_travel_profile,
    "peak_and_low_month": demand.peak_and_low_month,
    "peak_and_low_month_by_year": demand.peak_and_low_month_by_year,
    "top_bottom_cities_by_actual_trips": demand.top_bottom_cities_by_actual_trips,
    "trip_growth_month_over_month": demand.trip_growth_month_over_month,
    "driver_rating_distribution": demand.driver_rating_distribution,
    "ratings_by_city_month": demand.ratings_by_city_month,
    "passenger_type_mix": demand.passenger_type_mix,
    "repeat_frequency_share": passengers.repeat_frequency_share,
    "repeat_frequency_pivot": passengers.repeat_frequency_pivot,
    "repeat_frequency_vs_summary": passengers.repeat_frequency_vs_summary,
    "smoothed_monthly_trips": demand.smoothed_monthly_trips,
    "monthly_trip_trend_forecast": demand.monthly_trip_trend_forecast,
    "mean_repeat_rate_top_bottom": passengers.mean_repeat_rate_top_bottom,
    "repeat_rate_extreme_months": passengers.repeat_rate_extreme_months,
    "repeat_rate_extreme_months_by_year": passengers.repeat_rate_extreme_months_by_year,
    "top_bottom_cities_by_new_passengers": passengers.top_bottom_cities_by_new_passengers,
    "repeat_rate_monthly_and_citywide": passengers.repeat_rate_monthly_and_citywide,
    "city_repeat_rate": passengers.city_repeat_rate,
    "passenger_volume_extremes_by_rating": passengers.passenger_volume_extremes_by_rating,
    "top_bottom_cities_by_target_trips": targets.top_bottom_cities_by_target_trips,
    "monthly_trip_target_performance": targets.monthly_trip_target_performance,
    "monthly_trip_target_performance_by_year": targets.monthly_trip_target_performance_by_year,
    "city_month_scorecard": targets.city_month_scorecard,
    "cumulative_trips_vs_target": targets.cumulative_trips_vs_target,
}

# Reports that look back from the reference day.
DATED_REPORTS = {
    "daily_target_calendar": targets.daily_target_calendar,
    "recent_targets_by_day_type": targets.recent_targets_by_day_type,
    "recent_prorated_targets_by_day_type": targets.recent_prorated_targets_by_day_type,
    "recent_repeat_rate_top_bottom": passengers.recent_repeat_rate_top_bottom,
    "actual_trips_by_day_type": demand.actual_trips_by_day_type,
}


def run_all_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    as_of=None, parallelism: int = 8) -> DataFrame:
    """Write every report to ``output_dir/<report>``; return each report's folder and row count.

    ``output_dir`` defaults to ``reports/`` under the shared work folder. Once
    the rollup is written the reports are small, so up to ``parallelism`` of
    them are submitted at a time from a thread pool and share the cluster.
    The row counts are read back from the written folders.
    """
    out = (output_dir or f"{work_dir(spark)}/reports").rstrip("/")
    tables = Tables(spark, source_dir).with_trip_days(
        f"{default_target(spark, source_dir)}/trip_days-{uuid.uuid4().hex}")
    if as_of is None:
        as_of = tables.calendar.agg(F.max(parse_day("date"))).first()[0]
    # Prove the dimensions small and open the rollup once, before the report
    # threads share them.
    for shared in (tables.city_dim, tables.calendar_dim, tables.trip_days):
        shared.columns
    runs = [(name, report, {}) for name, report in REPORTS.items()]
    runs += [(name, report, {"as_of": as_of}) for name, report in DATED_REPORTS.items()]

    def write(run) -> None:
        name, report, options = run
        report(tables, **options).write.mode("overwrite").parquet(f"{out}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write, runs))
    counts = [spark.read.parquet(f"{out}/{name}")
              .agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("report"), F.lit(f"{out}/{name}").alias("path"), "rows")
              for name, _, _ in runs]
    return reduce(DataFrame.unionByName, counts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run every ride report for one reference day.")
    parser.add_argument("source_dir", help="folder holding the raw <table>.parquet files")
    parser.add_argument("output_dir", help="folder receiving one sub-folder per report")
    parser.add_argument("--as-of", help="reference day, YYYY-MM-DD (default: calendar's last day)")
    args = parser.parse_args(argv)
    spark = build_session("ridelens-reports")
    run_all_reports(spark, args.source_dir, args.output_dir, args.as_of).orderBy("report").show(
        len(REPORTS) + len(DATED_REPORTS), truncate=False)


if __name__ == "__main__":
    main()
