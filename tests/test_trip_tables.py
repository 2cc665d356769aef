"""Tables that grow with arriving trips: the mart, repairs and refreshed passenger tables. Rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ridelens.plans.builders import build_passenger_summary, build_repeat_distribution
from ridelens.sources import loaders, mart, refresh
from ridelens.sources.tables import RAW_SCHEMAS

NOON = dt.datetime(2024, 3, 1, 12)


def trip(n, date="01-03-2024", city="AA01", rider=7, at=NOON, fare="5.00"):
    return n and f"T{n}", date, city, rider, "new", 3, Decimal(fare), 5, 5, at


def write(spark, folder, **tables):
    for name in ("fact_trips", "trip_meter", "trip_csv_lines", "dim_city"):
        spark.createDataFrame(tables.get(name, []), RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_mart_holds_each_different_trip_once_with_its_reading(spark, tmp_path):
    header = "trip_id,date,city_id,passenger_id,passenger_type,distance_travelled(km),fare_amount,passenger_rating,driver_rating"
    source = write(
        spark, tmp_path / "in", dim_city=[("AA01", None)],
        fact_trips=[trip(1), trip(1), trip(2), trip(2, fare="6.00"), trip(None), trip(3, date="x"), trip(4, city="aa01 ")],
        trip_meter=[("T1", "AA01", NOON, 60), ("T1", "AA01", NOON, 60), ("T2", "AA01", NOON, 5), ("T4", "AA01", NOON, 5), ("T4", "AA01", NOON, 6)],
        trip_csv_lines=[("f", 1, header), ("f", 2, "T1,02-03-2024,AA01,7,new,3,5,5,5"), ("f", 3, "T9,02-03-2024")])
    for _ in range(2):  # a rerun leaves the same table
        rows = mart.build_trip_mart(spark, source, str(tmp_path / "out")).collect()
        assert sorted((r["source"], r["trip_id"] or "", r["day_type"], r["duration_s"]) for r in rows) == sorted([
            ("app", "T1", "Weekday", 60), ("app", "T2", "Weekday", None), ("app", "T2", "Weekday", None),
            ("app", "", "Weekday", None), ("app", "T4", "Weekday", None), ("phone", "T1", "Weekend", None)], key=str)
    assert {r["month"] for r in rows} == {dt.date(2024, 3, 1)} and len(rows[0]) == len(mart.MART_COLUMNS)
    assert loaders.quarantine(spark, str(tmp_path / "out"), "trip_csv").count() == 1


def test_ids_of_one_trip_and_one_reading_are_found_in_one_shuffle(spark, capsys):
    rated = [(*trip(3)[:7], *ratings, NOON) for ratings in ((None, 5), (5, None))]  # differ in where the null stands
    trips = spark.createDataFrame([trip(1), trip(1), trip(2), trip(None), *rated, trip(4)], RAW_SCHEMAS["fact_trips"])
    meter = spark.createDataFrame([("T1", "AA01", NOON, None), ("T2", "AA01", NOON, 5), ("T2", "AA01", NOON, None), ("T3", "AA01", NOON, 5),
                                   (None, "AA01", NOON, 5), ("T5", "AA01", NOON, 5)], RAW_SCHEMAS["trip_meter"])
    found = mart.single_readings(trips, meter)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [tuple(r) for r in found.collect()] == [("T1", NOON, None)]


def test_repaired_trips_join_the_loaded_ones(spark, tmp_path):
    trips = [trip(1), trip(2, date="x"), trip(2, date="x"), trip(3, city="ZZ99"), trip(4, date=None, city="?"),
             trip(5, date="x"), trip(6, date="x"), trip(6, date="y"), trip(None, date="x"), trip(7, city="ZZ99")]
    meter = [("T2", "ZZ99", NOON, 1), ("T3", " aa01", None, 1), ("T4", "AA01", NOON, 1), ("T6", "AA01", NOON, 1), ("T7", "ZZ98", NOON, 1)]
    source, out = write(spark, tmp_path / "in", fact_trips=trips, trip_meter=meter, dim_city=[("AA01", "A")]), str(tmp_path / "out")
    loaders.load_trips(spark, source, out)
    for _ in range(2):
        rows = mart.repair_rejected_trips(spark, source, out).collect()
    assert sorted((r["trip_id"], r["date_repaired"], r["city_repaired"]) for r in rows) == [
        ("T2", True, False), ("T2", True, False), ("T3", False, True), ("T4", True, True)]
    assert {(r["date"], r["city_id"]) for r in rows} == {(dt.date(2024, 3, 1), "AA01")}
    assert mart.all_trips(spark, out).count() == 1 + 4
    assert loaders.quarantine(spark, out, "fact_trips_repaired").count() == 5


def test_windows_in_a_row_leave_the_tables_of_one_build(spark, tmp_path):
    days = [dt.datetime(2024, 3, d) for d in range(1, 8)]
    trips = [trip(i, date=f"0{1 + i % 3}-0{1 + i % 2}-2024", rider=i % 4, city=f"A{i % 3}", at=days[i % 6]) for i in range(60)]
    source, out = write(spark, tmp_path / "in", fact_trips=trips + trips[:9]), str(tmp_path / "out")
    for since, until in ((2, 3), (3, 5), (3, 5), (5, 7)):
        last = refresh.refresh_passenger_tables(spark, source, days[since - 1], days[until - 1], out).collect()
    assert last and all(r["total_passengers"] >= r["previous_new"] + r["previous_repeat"] for r in last)
    for name, build in (("passenger_summary", build_passenger_summary), ("repeat_distribution", build_repeat_distribution)):
        expected = build(spark, source)
        assert {tuple(r) for r in spark.read.parquet(f"{out}/{name}").select(expected.columns).collect()} == {
            tuple(r) for r in expected.collect()}
    anew = refresh.refresh_passenger_tables(spark, source, days[3], days[6], out)  # no window ended there
    assert anew.count() > 0 and spark.read.parquet(f"{out}/_windows").count() == 2
