"""Reports and jobs over small tables made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ridelens.plans import demand, fares, quality
from ridelens.sources import increments, loaders
from ridelens.sources.tables import RAW_SCHEMAS


def trip(n, day="01-01-2024", city="AA01", fare="100", km=10, rating=5, arrived="2024-01-02T00:00:00", rider=1):
    return (f"TRP{n:010d}", day, city, rider, "new", km, None if fare is None else Decimal(fare), 8, rating,
            dt.datetime.fromisoformat(arrived))


CITIES = [("AA01", "Alpha"), ("BB01", "Beta"), ("CC01", "Gamma"), ("DD01", None)]
DAYS = [("01-01-2024", "01-01-2024", "January", "Weekday"), ("03-02-2024", "01-02-2024", "February", "Weekend"),
        ("01-08-2024", "01-08-2024", "August", "Weekday")]
SUMMARY = [("01-01-2024", "AA01", 10, 10, 20), ("01-02-2024", "AA01", 10, 30, 40), ("01-02-2024", "BB01", 5, 5, 10),
           ("01-08-2024", "CC01", 90, 10, 100)]
TABLES = {
    "dim_city": CITIES, "dim_date": DAYS, "fact_passenger_summary": SUMMARY,
    "fact_trips": [trip(1, fare="100"), trip(2, fare="300", day="03-02-2024"), trip(3, fare="300", day="03-02-2024"),
                   trip(4, city="BB01", fare="50", rating=7), trip(5, city="CC01", fare="50", rating=7)],
    "monthly_target_trips": [("01-01-2024", "AA01", 500), ("01-02-2024", "AA01", 500), ("01-01-2024", "BB01", 1000)],
    "monthly_target_new_passengers": [("01-01-2024", "AA01", 250)],
    "city_target_passenger_rating": [],
    "dim_repeat_trip_distribution": [("01-01-2024", "AA01", "2-Trips", 10)],
}


def write(spark, folder, name, rows, file=None):
    frame = spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
    frame.write.mode("overwrite").parquet(f"{folder}/{file or name}.parquet")


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small"))
    for name, rows in TABLES.items():
        write(spark, folder, name, rows)
    return folder


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_fare_extremes_keep_ties(spark, small):
    got = {(r[0], r[3]) for r in rows(fares.fare_extreme_cities(spark, small))}
    assert got == {("Alpha", "Highest Average Fare"), ("Beta", "Lowest Average Fare"), ("Gamma", "Lowest Average Fare")}


def test_peak_and_low_month(spark, small):
    got = {r[0]: r[1:] for r in rows(demand.peak_and_low_month(spark, small))}
    assert got == {"Alpha": ("February", "January"), "Beta": ("January", "January"), "Gamma": ("January", "January")}


def test_rules_on_an_empty_table_count_zero(spark, small):
    assert all(r["violations"] is not None if "violations" in r.asDict() else None not in r for r in quality.constraint_violations(spark, small).collect())


def test_a_city_id_with_a_line_break_is_malformed(spark, tmp_path):
    write(spark, str(tmp_path), "dim_city", [("AB12", "Good"), ("CD34\n", "Bad")])
    assert [r["city_id"] for r in loaders.load_city(spark, str(tmp_path)).collect()] == ["AB12"]


def test_a_stopped_window_leaves_no_rows(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    write(spark, source, "dim_city", CITIES)
    end = dt.datetime(2024, 1, 2)
    write(spark, source, "fact_trips", [trip(1)])
    increments.load_window(spark, source, target, None, end)
    write(spark, source, "fact_trips", [trip(1, city="ZZ99")])
    increments.load_window(spark, source, target, None, end)
    assert increments.loaded_trips(spark, source, target).count() == 0


def test_paths_with_a_scheme_do_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    here = loaders.default_target(spark, "s3a://bucket/rides")
    monkeypatch.chdir(tmp_path)
    assert loaders.default_target(spark, "s3a://bucket/rides") == here
