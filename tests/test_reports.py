"""Reports without a single right answer, checked against brute force; helpers on odd rows."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ridelens.functions.dates import parse_day
from ridelens.functions.numeric import rounded_quotient
from ridelens.jobs import REPORTS
from ridelens.operators.ranking import top_and_bottom
from ridelens.plans import approx
from ridelens.sources.tables import read_raw


def test_day_parsing_accepts_only_the_two_forms(spark):
    texts = ["01-02-2024", "1-2-2024", "2024-02-01", "31-02-2024", "2024/05/14", "N/A", "",
             "01-02-2024 ", "1-02-24", "2024-2-1", "001-02-2024", "+2024-02-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_day("t").alias("d")).collect()]
    day = pd.Timestamp("2024-02-01").date()
    assert got == [day, day, day] + [None] * 10


def test_rounded_quotient_is_exact_half_away_from_zero(spark):
    cases = [(23, 160, 100, 14.38), (-23, 160, 100, -14.38), (23, -160, 100, -14.38),
             (1, 3, 100, 33.33), (2, 3, 100, 66.67), (5, 0, 100, None), (None, 3, 1, None),
             (1, 8, 1, 0.13), (-1, 8, 1, -0.13), (0, 7, 100, 0.0)]
    df = spark.createDataFrame([(n, d, f) for n, d, f, _ in cases], "n long, d long, f int")
    got = []
    for n, d, f, _ in cases:
        one = df.filter((F.col("f") == f) & F.col("n").eqNullSafe(n) & (F.col("d") == d))
        got.append(one.select(rounded_quotient(F.col("n"), F.col("d"), factor=f)).first()[0])
    assert got == [c[3] for c in cases]


def test_top_and_bottom_keeps_each_row_once_when_the_ends_overlap(spark):
    df = spark.createDataFrame([("a", 3), ("b", None), ("c", 1), (None, 2)], "k string, v int")
    picked = top_and_bottom(df, "v", 3, ["k"], label="end").orderBy("_rank_desc").collect()
    assert [(r.k, r.end) for r in picked] == [("a", "Top"), (None, "Top"), ("c", "Top"),
                                              ("b", "Bottom")]


def _trips(spark, source):
    day = parse_day("date")
    return (read_raw(spark, source, "fact_trips")
            .withColumn("_city", F.upper(F.trim("city_id")))
            .withColumn("_month", F.trunc(day, "month")).withColumn("_day", day))


def test_distinct_passenger_estimates_within_bounds(spark, data_root):
    source = f"{data_root}/odd"
    exact = {(r[0], r[1]): r[2] for r in
             _trips(spark, source)
             .filter(F.col("passenger_id").isNotNull() & F.col("_day").isNotNull())
             .groupBy("_city", "_month").agg(F.count_distinct("passenger_id")).collect()}
    est = {(r.city_id, r.month): r.passengers
           for r in approx.approx_distinct_passengers(spark, source).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_fare_quantiles_within_rank_bounds(spark, data_root):
    source = f"{data_root}/odd"
    trips = read_raw(spark, source, "fact_trips").toPandas()
    cities = read_raw(spark, source, "dim_city").toPandas()
    fares = trips.merge(cities, on="city_id").dropna(subset=["fare_amount"])
    got = approx.approx_fare_quantiles(spark, source).toPandas()
    assert len(got) == fares["city_name"].nunique(dropna=False)
    for row in got.itertuples():
        mine = fares[fares["city_name"] == row.city_name] if row.city_name is not None \
            else fares[fares["city_name"].isna()]
        values = sorted(mine["fare_amount"])
        n = len(values)
        assert row.fares == n
        for q, answer in ((0.5, row.median_fare), (0.95, row.p95_fare)):
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (row, q)


def test_frequent_passengers_meet_both_support_bounds(spark, data_root):
    source = f"{data_root}/odd"
    counts = (_trips(spark, source).filter(F.col("passenger_id").isNotNull())
              .groupBy("_city", "passenger_id").count().toPandas())
    totals = counts.groupby("_city")["count"].sum()
    got = {(r.city_id, r.passenger_id): r.trips
           for r in approx.approx_frequent_passengers(spark, source).collect()}
    for row in counts.itertuples():
        n = totals[row._1]
        if row.count >= 0.001 * n:
            assert got.get((row._1, row.passenger_id)) == row.count
        if row.count < 0.0005 * n:
            assert (row._1, row.passenger_id) not in got


def test_reports_over_a_written_rollup_equal_reports_over_raw_trips(spark, data_root):
    from conftest import assert_same_rows
    from ridelens.sources.tables import Tables

    raw = Tables(spark, f"{data_root}/odd")
    rolled = raw.with_trip_days(tempfile.mkdtemp(prefix="ridelens-rollup-"))
    for name, report in REPORTS.items():
        assert_same_rows(report(rolled).collect(), report(raw).collect(), name)
