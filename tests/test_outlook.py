"""Demand shifts against an exhaustive search, and the month outlook on hand-made arrivals."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from ridelens.plans.outlook import demand_level_shifts, level_periods, month_end_outlook
from ridelens.sources.tables import RAW_SCHEMAS


def exhaustive(series: list[int], min_days: int) -> list[tuple[int, int]]:
    n = len(series)
    noise = sum((b - a) ** 2 for a, b in zip(series, series[7:])) / max(n - 7, 1) / 2

    def cost(edges):
        parts = [series[a:b] for a, b in zip(edges, edges[1:])]
        return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + 3 * noise * math.log(n) for p in parts)

    options = [(0, *cut, n) for k in range(max(1, n // min_days)) for cut in itertools.combinations(range(1, n), k)]
    options = [e for e in options if len(e) == 2 or min(b - a for a, b in zip(e, e[1:])) >= min_days]
    best = min(round(cost(e), 6) for e in options)
    edges = min((e for e in options if round(cost(e), 6) == best), key=lambda e: (len(e), e))
    return list(zip(edges, edges[1:]))


@pytest.mark.parametrize("seed", range(30))
def test_periods_equal_an_exhaustive_search(seed):
    draw = random.Random(seed)
    series = [draw.choice([0, 5, 20]) * (i // 6 % 2) + draw.randint(0, draw.choice([0, 3])) for i in range(draw.randint(1, 20))]
    assert level_periods(series, 4) == exhaustive(series, 4)


def trip(n, day, arrived):
    return f"T{n}", f"{day:%d-%m-%Y}", "AA01", n, "new", 3, None, 5, 5, arrived


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_lasting_rise_is_found_on_its_day(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(80)]
    trips = [trip(f"{i}-{k}", day, None)[:3] + (1,) + trip(0, day, None)[4:] for i, day in enumerate(days) for k in range(2 if i < 40 else 5)]
    calendar = [(f"{d:%d-%m-%Y}", "", "", "") for d in days]
    got = demand_level_shifts(spark, write(spark, tmp_path, fact_trips=trips + trips[:50], dim_date=calendar)).collect()
    assert sorted(tuple(r)[1:] for r in got) == [(days[0], days[39], 2.0), (days[40], days[79], 5.0)]


def test_outlook_knows_only_what_had_arrived(spark, tmp_path):
    def month(m, late):
        days = [dt.date(2024, m, d) for d in range(1, 31)]
        return [trip(m * 1000 + d.day * 10 + k, d, dt.datetime.combine(d, dt.time()) + dt.timedelta(days=late)) for d in days for k in range(4)]

    targets = [("01-03-2024", "AA01", 100), ("01-04-2024", "AA01", 200), ("01-04-2024", "BB01", None)]

    def outlook(name, late):
        trips = month(3, 3) + month(4, 3) + late
        folder = write(spark, tmp_path / name, fact_trips=trips, monthly_target_trips=targets)
        return {(r["city_id"], r["month"].month): r for r in month_end_outlook(spark, folder).collect()}

    got = outlook("a", [])
    april = got["AA01", 4]
    assert (april["trips_so_far"], april["actual_trips"], april["trip_target"]) == (48, 120, 200)
    assert april["expected_trips"] == pytest.approx(120 / 31 * 30) and april["expected_status"] == "Below Target"
    assert got["AA01", 3]["expected_status"] == "Below Target" and got["BB01", 4]["expected_trips"] == 0
    more = outlook("b", [trip(i, dt.date(2024, 4, 2), dt.datetime(2024, 4, 16)) for i in range(50)])
    assert more["AA01", 4]["expected_trips"] == april["expected_trips"] and more["AA01", 4]["actual_trips"] == 170
