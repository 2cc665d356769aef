"""Trips under way while readings arrive in several files. Rows are made up."""

from __future__ import annotations

import datetime as dt

from ridelens.sources.tables import RAW_SCHEMAS
from ridelens.streaming.live import trips_under_way

NOON = dt.datetime(2024, 3, 1, 12)


def reading(trip, minute, seconds, city="AA01"):
    return trip, city, None if minute is None else NOON + dt.timedelta(minutes=minute), seconds


def test_timers_end_trips_and_late_readings_count(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / name) for name in ("in", "out", "progress"))

    def arrive(i, *rows):
        spark.createDataFrame(rows, RAW_SCHEMAS["trip_meter"]).coalesce(1).write.parquet(f"{source}/trip_meter-{i}.parquet")
        found = trips_under_way(spark, source, target, checkpoint).collect()
        return {r["city_id"]: r["trips"] for r in found}, {r["as_of"] for r in found}

    first = arrive(0, reading("A", 0, 600), reading("A", 0, 600), reading("B", 0, None), reading("C", 5, 3600, " bb02"),
                   reading("D", None, 60), reading("E", 1, 0), reading(None, 5, 90_000, None))
    assert first == ({"AA01": 2, "BB02": 1, None: 1}, {NOON + dt.timedelta(minutes=5)})
    # Only another city reports: A's end at minute 10 is reached without a further record of AA01.
    assert arrive(1, reading("F", 10, 60, "BB02"))[0] == {"AA01": 1, "BB02": 2, None: 1}
    # A reading that comes late, and the length of B, which is over by now.
    assert arrive(2, reading("G", 2, 3600), reading("B", 0, 300))[0] == {"AA01": 1, "BB02": 2, None: 1}
    # The unknown length of B must not come back, and all rides end after the longest one.
    assert arrive(3, reading("B", 0, None))[0] == {"AA01": 1, "BB02": 2, None: 1}
    assert arrive(4, reading("H", 13 * 60, 60, "CC03"))[0] == {"CC03": 1}


def test_an_empty_feed_has_no_trips_under_way(spark, tmp_path):
    spark.createDataFrame([], RAW_SCHEMAS["trip_meter"]).write.parquet(f"{tmp_path}/in/trip_meter.parquet")
    assert trips_under_way(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/progress").count() == 0
