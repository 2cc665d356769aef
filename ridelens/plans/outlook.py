"""Where demand is heading: lasting shifts of its level, and whether a month will reach its target."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.dates import month_start, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.sources.tables import Tables, broadcast_if_bounded, tables_job


def level_periods(trips: Sequence[int], min_days: int = 28, weight: float = 3.0) -> list[tuple[int, int]]:
    """(first, end) of the periods that fit a daily series best, each around a level of its own.

    Dynamic programming over the end of the last period, which finds the best of all divisions. A period
    costs its squared distance to its mean plus `weight` x v x ln(days), where v is half the mean squared
    difference of days a week apart: the noise that weekdays do not explain. Equal costs go to fewer
    periods, then to earlier shifts.
    """
    series = np.asarray(trips, float)
    n = len(series)
    if n < 2 * min_days:
        return [(0, n)]
    weekly = series[7:] - series[:-7]
    noise = float(np.mean(weekly**2)) / 2 if len(weekly) else 0.0
    fixed = weight * noise * np.log(n)
    shifted = series - np.round(series.mean())  # keeps the squares small
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted**2))
    close = 1e-9 * (squares[-1] + fixed + 1)
    cost, shifts = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0.0
    for end in range(min_days, n + 1):
        begins = np.arange(0, end - min_days + 1)
        inside = squares[end] - squares[begins] - (sums[end] - sums[begins]) ** 2 / (end - begins)
        total = cost[begins] + inside + fixed
        least = total.min()
        ties = begins[total <= least + close]
        cost[end], shifts[end] = least, min((shifts[b] + (int(b),) for b in ties), key=lambda s: (len(s), s))
    return list(zip(shifts[n], (*shifts[n][1:], n)))


@tables_job
def demand_level_shifts(tables: Tables, min_days: int = 28) -> DataFrame:
    """Periods in which a city's daily trips kept to one level, with their mean.

    Trips are counted per city and day first; one city's series is as long as the calendar.
    """
    days = tables.calendar.select(parse_day("date").alias("day")).dropna().distinct()
    counts = (tables.trips.distinct()
              .groupBy(normalize_city_id("city_id").alias("city_id"), parse_day("date").alias("day")).count()
              .join(broadcast_if_bounded(days), "day"))
    grid = counts.select("city_id").distinct().crossJoin(broadcast_if_bounded(days))  # cities x days, whatever the traffic
    series = grid.join(counts, ["city_id", "day"], "left").select("city_id", "day", F.coalesce("count", F.lit(0)).alias("trips"))

    def divide(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values("day", ignore_index=True)
        return pd.DataFrame([
            (city["city_id"][0], city["day"][first], city["day"][end - 1], float(city["trips"][first:end].mean()))
            for first, end in level_periods(city["trips"], min_days)], columns=["city_id", "first_day", "last_day", "trips_per_day"])

    return series.groupBy("city_id").applyInPandas(divide, "city_id string, first_day date, last_day date, trips_per_day double")


@tables_job
def month_end_outlook(tables: Tables, day: int = 16, months: int = 6) -> DataFrame:
    """What each monthly target looks like on one day of the month, from the records received by then.

    Earlier months tell how many more trips a month gets for each one known on that day. All cities
    together give that ratio, over the last `months` months as far as they were known at the time;
    without an earlier month the days passed give it. What is still to come is shared out by the trips
    known of each city in all these months, since a small city's half month is mostly chance. Trips are
    counted per month and month of arrival in one pass, and everything else works on those counts.
    """
    target = parse_day("month")
    targets = (tables.trip_targets.groupBy("city_id", month_start(target).alias("month"))
               .agg(F.sum("total_target_trips").alias("trip_target")).filter("month IS NOT NULL"))
    # The first month whose outlook knows the record: it is made at midnight that starts the day.
    outlook = month_start(F.add_months(F.date_sub(F.to_date("ingested_at"), day - 1), 1))
    counts = (tables.trips.filter("trip_id IS NOT NULL")
              .groupBy("city_id", month_start(parse_day("date")).alias("month"), outlook.alias("known")).count()
              .filter("month IS NOT NULL"))
    actual = counts.groupBy("city_id", "month").agg(F.sum("count").alias("actual_trips"))
    now = targets.select(F.col("month").alias("now")).distinct()
    seen = counts.join(broadcast_if_bounded(now), (F.col("known") <= F.col("now")) & F.col("month").between(F.add_months("now", -months), F.col("now")))
    current, early = F.col("month") == F.col("now"), F.col("known") <= F.col("month")
    days = F.dayofmonth(F.last_day("month"))
    known = seen.groupBy("now", "city_id").agg(
        F.sum(F.when(current, F.col("count"))).alias("so_far"), F.sum("count").alias("seen"),
        F.sum(F.when(~current, F.col("count") / days)).alias("whole"), F.sum(F.when(~current & early, F.col("count"))).alias("part"))
    everywhere = known.groupBy("now").agg(*[F.sum(c).alias(f"all_{c}") for c in ("so_far", "seen", "whole", "part")])
    shares = (known.join(broadcast_if_bounded(everywhere), "now").withColumnRenamed("now", "month"))
    growth = F.coalesce(F.try_divide("all_whole", "all_part"), F.lit(1 / max(day - 1, 1))) * days
    to_come = F.col("seen") / F.col("all_seen") * F.col("all_so_far") * F.greatest(growth - 1, F.lit(0.0))
    so_far = F.coalesce("so_far", F.lit(0))
    expected = (so_far + F.coalesce(to_come, F.lit(0.0))).alias("expected_trips")
    rows = targets.join(shares, ["city_id", "month"], "left").join(actual, ["city_id", "month"], "left")
    return rows.select("city_id", "month", "trip_target", so_far.alias("trips_so_far"), expected,
                       F.when(expected > F.col("trip_target"), "Above Target").otherwise("Below Target").alias("expected_status"),
                       F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"))
