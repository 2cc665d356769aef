"""Taximeter reports, CSV trips and passengers' return, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ridelens.plans import loyalty, meters
from ridelens.sources import loaders
from ridelens.sources.tables import RAW_SCHEMAS

HEADER = ("trip_id,date,city_id,passenger_id,passenger_type,distance_travelled(km),fare_amount,"
          "passenger_rating,driver_rating")


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def reading(n, at, seconds=60, city="AA01"):
    return f"T{n}", city, at and dt.datetime.fromisoformat(at), seconds


def test_peak_counts_overlaps_on_both_sides_of_midnight(spark, tmp_path):
    rides = [reading(1, "2024-01-01T10:00:00", 600), reading(2, "2024-01-01T10:10:00", 600),  # touch, do not overlap
             reading(3, "2024-01-01T23:50:00", 1200), reading(4, "2024-01-01T23:55:00", 1200),
             reading(4, "2024-01-01T23:55:00", 1200),  # delivered twice
             reading(5, "2024-01-03T23:59:00", 60),  # ends as the next day begins
             reading(6, "2024-01-05T08:00:00", 43200), reading(7, None), reading(8, "2024-01-05T08:00:00", 0)]
    got = {tuple(r)[1:] for r in meters.peak_concurrent_trips(spark, write(spark, tmp_path, trip_meter=rides)).collect()}
    assert got == {(dt.date(2024, 1, 1), 2, dt.datetime(2024, 1, 1, 23, 55)),
                   (dt.date(2024, 1, 2), 2, dt.datetime(2024, 1, 2)),
                   (dt.date(2024, 1, 3), 1, dt.datetime(2024, 1, 3, 23, 59))}


def test_forecast_rests_on_earlier_weeks_alone(spark, tmp_path):
    past = [reading(i, f"2024-01-0{1 + i % 2}T09:00:00") for i in range(8)]  # Monday and Tuesday
    late = [reading(20, "2024-01-08T09:30:00"), reading(21, "2024-01-09T11:00:00", city="NEW1")]
    got = meters.hourly_demand_forecast(spark, write(spark, tmp_path, trip_meter=past + late), "2024-01-08", weeks=2)
    rows = {r["hour_start"]: r for r in got.collect()}
    assert got.count() == len(rows) == 168 and {r["city_id"] for r in rows.values()} == {"AA01"}
    monday, tuesday, later = (rows[dt.datetime(2024, 1, d, 9)] for d in (8, 9, 10))
    assert (monday["forecast_trips"], monday["actual_trips"]) == (2.0, 1)
    assert (tuesday["forecast_trips"], tuesday["actual_trips"]) == (2.0, 0)
    assert (later["forecast_trips"], later["actual_trips"]) == (0.0, None)


def test_reports_of_empty_feeds_are_empty(spark, tmp_path):
    folder = write(spark, tmp_path, trip_meter=[], fact_trips=[], dim_date=[], dim_city=[])
    for report in (meters.hourly_demand, meters.fare_per_minute, meters.peak_concurrent_trips,
                   meters.hourly_demand_forecast, loyalty.passenger_retention_cohorts, loyalty.passenger_return_model):
        assert report(spark, folder).count() == 0


def test_return_model_predicts_from_the_first_day(spark, tmp_path):
    def trip(rider, day, km):
        return f"T{rider}-{day}", f"{day:02d}-01-2024", "AA01", rider, "new", km, Decimal("10"), 5, 5, None

    trips = [trip(r, 1, 50 if r % 2 else 1) for r in range(40)] + [trip(r, 4, 1) for r in range(1, 40, 2)]
    trips += [trip(90, 9, 50)]  # too late to know
    days = [(f"{d:02d}-01-2024", "01-01-2024", "January", "Weekday") for d in range(1, 11)]
    got = {r["passenger_id"]: r for r in loyalty.passenger_return_model(
        spark, write(spark, tmp_path, fact_trips=trips, dim_date=days), days=3).collect()}
    assert got[1]["returned"] is True and got[0]["returned"] is False and got[90]["returned"] is None
    assert got[0]["return_probability"] < 0.2 < 0.8 < got[90]["return_probability"]


CSV_LINES = [
    ('T1,1-2-2024, aa01 ,7,new,"3","1.50",5,+6\r', None),
    ("T1,2024-02-01,AA01,,,,,,", None),
    ("T1,01-02-2024,AA01,7.0,new,3.100,0012345678.90,5,6", None),
    ("T1,01-02-2024,AA01,7,new,abc,1,5,6", "distance_km_malformed"),
    ('T1,01-02-2024,AA01,7,new,3,"1,317.69",5,6', "fare_amount_malformed"),
    ("T1,01-02-2024,AA01,7,new,3,1.005,5,6", "fare_amount_malformed"),
    ("T1,01-02-2024,AA01,7,new,3,1,5.5,6", "passenger_rating_malformed"),
    ("T1,01-02-2024,AA01,7,new,3,1,5,99999999999", "driver_rating_malformed"),
    ("T1,01-02-2024,AA01,1e3,new,3,1,5,6", "passenger_id_malformed"),
    ("T1,01-02-2024,AA01,7,new,3,1,5", "field_count"),
    ("T1,01-02-2024,AA01,7,new,3,1,50,5,6", "field_count"),
    ("T1,31-02-2024,AA01,7,new,3,1,5,6", "date_unparseable"),
    ("T1,01-02-2024,ZZ99,7,new,3,1,5,6", "city_unknown"),
    (" ", None),
]


def test_csv_lines_are_loaded_or_kept_for_repair(spark, tmp_path):
    lines = [("f.csv", n, line) for n, (line, _) in enumerate(CSV_LINES, 2)]
    folder = write(spark, tmp_path / "in", dim_city=[("AA01", "Alpha")], trip_csv_lines=[("f.csv", 1, HEADER), *lines])
    for _ in range(2):  # a rerun leaves the same tables
        good = loaders.load_trip_csv(spark, folder, str(tmp_path / "out")).collect()
    bad = loaders.quarantine(spark, str(tmp_path / "out"), "trip_csv").collect()
    assert {(r["line_no"], r["source_line"], r["reject_reason"]) for r in bad} == {
        (n, line, reason) for n, (line, reason) in enumerate(CSV_LINES, 2) if reason}
    day = dt.date(2024, 2, 1)
    assert sorted(map(tuple, good), key=str) == sorted([
        ("T1", day, "AA01", 7, "new", Decimal("3.00"), Decimal("1.50"), 5, 6),
        ("T1", day, "AA01", None, None, None, None, None, None),
        ("T1", day, "AA01", 7, "new", Decimal("3.10"), Decimal("12345678.90"), 5, 6)], key=str)


def test_target_tables_with_real_dates_load_like_text(spark, tmp_path):
    text = [("01-01-2024", "AA01", 5), ("2024-01-01", "AA01", 6), ("1-2-2024", "AA01", None), ("x", "BB01", 1)]
    ratings = [("AA01", 8.255), ("BB01", 10.0), ("TOOLONG", 1.0)]
    trips = spark.createDataFrame(text, RAW_SCHEMAS["monthly_target_trips"])
    riders = spark.createDataFrame(text[2:], RAW_SCHEMAS["monthly_target_new_passengers"])
    rated = spark.createDataFrame(ratings, RAW_SCHEMAS["city_target_passenger_rating"])
    expected = [("monthly_target_trips", dt.date(2024, 2, 1), "AA01", None),
                ("monthly_target_new_passengers", dt.date(2024, 2, 1), "AA01", None),
                ("city_target_passenger_rating", None, "AA01", Decimal("8.26"))]
    typed = [t.withColumn("month", loaders.parse_day("month")) for t in (trips, riders)]
    for name, frames in (("text", (trips, riders)), ("dates", typed)):
        got = loaders.load_target_tables(*frames, rated, str(tmp_path / name))
        assert [tuple(r) for r in got.collect()] == expected


def test_copies_of_readings_are_removed_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(meters, "ROWS_PER_TASK", 10)
    rides = [(f"T{i % 90}", "AA01", dt.datetime(2024, 3, 1, 12), 60 + i % 2) for i in range(180)]
    found = meters.different_readings(spark.createDataFrame(rides, RAW_SCHEMAS["trip_meter"]), F.col("duration_s") == 60)
    assert found.rdd.getNumPartitions() == 18 and found.count() == 45
