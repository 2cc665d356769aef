"""Do passengers come back: cohorts by first month, a return model, and what goes with repeat rates."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.dates import is_weekend, month_start, parse_day
from ridelens.functions.keys import normalize_city_id
from ridelens.functions.numeric import cents, rounded_quotient, unrounded_quotient
from ridelens.functions.sql import sql_canonical_city, sql_day, sql_ratio
from ridelens.sources.tables import Tables, broadcast_if_bounded, tables_job


@tables_job
def passenger_retention_cohorts(tables: Tables) -> DataFrame:
    """Per city, how many of the passengers who first rode in a month ride again in each later month.

    The months of one passenger are gathered on each task first; the calendar bounds their number.
    """
    months = tables.calendar.select(month_start(parse_day("date")).alias("month")).dropna().distinct()
    trips = tables.trips.filter("passenger_id IS NOT NULL").select(
        normalize_city_id("city_id").alias("city_id"), "passenger_id", month_start(parse_day("date")).alias("month"))
    ridden = (trips.join(broadcast_if_bounded(months), "month").groupBy("city_id", "passenger_id")
              .agg(F.collect_set("month").alias("months")))
    active = (ridden.select("city_id", F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("city_id", "cohort_month", "month").agg(F.count("*").alias("active")))
    cohorts = active.groupBy("city_id", "cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("cohort_passengers"),
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"))
    later = cohorts.join(broadcast_if_bounded(months), F.col("month") >= F.col("cohort_month"))
    active = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    return later.select(
        "city_id", "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_passengers", active.alias("active_passengers"),
        rounded_quotient(active, F.col("cohort_passengers"), factor=100).alias("retention_pct"))


PASSENGER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('month', {sql_day('date')})::DATE AS month FROM dim_date
           WHERE {sql_day('date')} IS NOT NULL),
t AS (SELECT DISTINCT {sql_canonical_city()} AS city_id, passenger_id,
             date_trunc('month', {sql_day('date')})::DATE AS month
      FROM fact_trips WHERE passenger_id IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY city_id, passenger_id) AS cohort_month FROM t SEMI JOIN m USING (month)),
c AS (SELECT city_id, cohort_month, count(DISTINCT passenger_id) AS size FROM f GROUP BY ALL),
a AS (SELECT c.city_id, c.cohort_month, datediff('month', c.cohort_month, m.month) AS months_since, c.size,
             count(f.passenger_id) AS active
      FROM c JOIN m ON m.month >= c.cohort_month
      LEFT JOIN f ON f.city_id = c.city_id AND f.cohort_month = c.cohort_month AND f.month = m.month GROUP BY ALL)
SELECT city_id, cohort_month, CAST(months_since AS INT) AS months_since, size AS cohort_passengers,
       active AS active_passengers, {sql_ratio('active', 'size', 100)} AS retention_pct
FROM a
"""

RETURN_FEATURES = ("rides", "fare", "km", "passenger_rating", "driver_rating", "weekend")


@tables_job
def passenger_return_model(tables: Tables, days: int = 30) -> DataFrame:
    """Per passenger the first trip day, whether they rode again within `days`, and a prediction of that.

    A logistic regression on the rides of the first day alone, fitted on all passengers whose `days`
    have passed. Where there is nothing to learn from, or only one outcome, its share stands for all.
    """
    calendar = tables.calendar.select(parse_day("date").alias("day")).dropna().distinct()
    last = calendar.agg(F.max("day").alias("last")).first()["last"]
    trips = tables.trips.filter("passenger_id IS NOT NULL").withColumn("day", parse_day("date"))
    daily = trips.join(broadcast_if_bounded(calendar), "day").groupBy("passenger_id", "day").agg(
        F.count_distinct("trip_id").cast("double").alias("rides"),
        # Fares and distances are kept in a range where one stuck meter cannot steer the fit.
        F.coalesce(F.log1p(F.least(F.greatest(F.avg("fare_amount").cast("double"), F.lit(0.0)), F.lit(1e4))), F.lit(0.0)).alias("fare"),
        F.coalesce(F.log1p(F.avg("distance_travelled_km")), F.lit(0.0)).alias("km"),
        F.coalesce(F.avg("passenger_rating"), F.lit(7.0)).alias("passenger_rating"),
        F.coalesce(F.avg("driver_rating"), F.lit(7.0)).alias("driver_rating"))
    in_order = Window.partitionBy("passenger_id").orderBy("day")
    until = F.date_add("day", days)
    first = (daily.withColumns({"next": F.lead("day").over(in_order), "n": F.row_number().over(in_order)})
             .filter("n = 1")
             .withColumn("weekend", is_weekend(F.col("day")).cast("double"))
             .withColumn("returned", F.when(until <= F.lit(last), F.coalesce(F.col("next") <= until, F.lit(False)))))
    rows = VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features").transform(
        first.select("passenger_id", F.col("day").alias("first_trip"), "returned", *RETURN_FEATURES)).checkpoint()
    known = rows.filter("returned IS NOT NULL").withColumn("label", F.col("returned").cast("double"))
    share, least, most = known.agg(F.avg("label"), F.min("label"), F.max("label")).first()
    if least == most:
        return rows.select("passenger_id", "first_trip", "returned",
                           F.lit(0.5 if share is None else share).alias("return_probability"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(known)
    return model.transform(rows).select("passenger_id", "first_trip", "returned",
                                        vector_to_array("probability")[1].alias("return_probability"))


FACTORS = ("trips", "mean_fare", "mean_distance", "mean_passenger_rating", "mean_driver_rating", "weekend_share")


@tables_job
def repeat_rate_factors(tables: Tables) -> DataFrame:
    """Pearson correlation of each trait of a city-month's trips with its repeat-passenger rate.

    City-months weigh the same. The correlation is null where fewer than two have the factor or
    either side does not vary.
    """
    summary = (tables.summary.groupBy("city_id", month_start(parse_day("month")).alias("month"))
               .agg(F.sum("repeat_passengers").alias("repeats"), F.sum("total_passengers").alias("total")))
    rates = summary.select("city_id", "month", unrounded_quotient(F.col("repeats"), F.col("total")).alias("rate"))
    day = parse_day("date")
    months = tables.trip_days.groupBy("city_id", month_start(day).alias("month")).agg(
        F.sum(F.when(is_weekend(day), F.col("rows")).otherwise(0)).alias("weekend"),
        *[F.sum(c).alias(c) for c in ("rows", "fare", "fares", "km", "kms", "pr", "pn", "dr", "dn")])
    traits = rates.filter("rate IS NOT NULL").join(months, ["city_id", "month"]).select(
        "rate", F.col("rows").cast("double").alias("trips"),
        unrounded_quotient(cents(F.col("fare")), F.col("fares") * 100).alias("mean_fare"),
        unrounded_quotient(F.col("km"), F.col("kms")).alias("mean_distance"),
        unrounded_quotient(F.col("pr"), F.col("pn")).alias("mean_passenger_rating"),
        unrounded_quotient(F.col("dr"), F.col("dn")).alias("mean_driver_rating"),
        unrounded_quotient(F.col("weekend"), F.col("rows")).alias("weekend_share"))

    def figures(factor: str):
        x, y = F.col(factor), F.when(F.col(factor).isNotNull(), F.col("rate"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        spread = F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0))
        return F.struct(F.lit(factor).alias("factor"), F.count(x).alias("city_months"),
                        F.when(varies, F.covar_pop(x, y) / spread).alias("correlation"))

    return traits.agg(F.array(*map(figures, FACTORS)).alias("rows")).select(F.inline("rows"))


_SAME = "(min({0}) < max({0}) AND min(rate) FILTER ({0} IS NOT NULL) < max(rate) FILTER ({0} IS NOT NULL))"

REPEAT_RATE_FACTORS_SQL = f"""
WITH s AS (SELECT city_id, date_trunc('month', {sql_day('month')})::DATE AS month,
                  sum(repeat_passengers) / nullif(sum(total_passengers), 0) AS rate
           FROM fact_passenger_summary GROUP BY ALL),
t AS (SELECT city_id, date_trunc('month', {sql_day('date')})::DATE AS month, count(*)::DOUBLE AS trips,
             avg(fare_amount) AS mean_fare, avg(distance_travelled_km) AS mean_distance,
             avg(passenger_rating) AS mean_passenger_rating, avg(driver_rating) AS mean_driver_rating,
             avg((isodow({sql_day('date')}) > 5)::INT) AS weekend_share
      FROM fact_trips WHERE {sql_day('date')} IS NOT NULL GROUP BY ALL),
j AS (SELECT * FROM s JOIN t USING (city_id, month) WHERE rate IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{x}' AS factor, count({x}) AS city_months, CASE WHEN {_SAME.format(x)} THEN corr({x}, rate) END "
    "AS correlation FROM j" for x in FACTORS)


@tables_job
def months_since_last_ride(tables: Tables) -> DataFrame:
    """Passengers per city, month in which they rode and the month of their ride before it.

    A few hundred rows per city from which `count_passengers` answers every span. The null city stands
    for all cities together; `before` is null for a first month.
    """
    months = tables.calendar.select(month_start(parse_day("date")).alias("month")).dropna().distinct()
    trips = tables.trips.filter("passenger_id IS NOT NULL").select(
        normalize_city_id("city_id").alias("city_id"), "passenger_id", month_start(parse_day("date")).alias("month"))
    local = (trips.join(broadcast_if_bounded(months), "month").groupBy("city_id", "passenger_id")
             .agg(F.collect_set("month").alias("months")))
    everywhere = local.groupBy(F.lit(None).cast("string").alias("city_id"), "passenger_id").agg(
        F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"))
    ridden = local.unionByName(everywhere).withColumn("months", F.sort_array("months"))
    steps = F.transform("months", lambda month, i: F.struct(month.alias("month"), F.get("months", i - 1).alias("before")))
    return ridden.select("city_id", F.inline(steps)).groupBy("city_id", "month", "before").agg(F.count("*").alias("passengers"))


def count_passengers(steps: DataFrame, spans: DataFrame) -> DataFrame:
    """Different passengers in each span (`first_month`, `last_month`) and city, from `months_since_last_ride`.

    A passenger counts in the first month of the span in which they rode: the one whose ride before it
    lies ahead of the span.
    """
    cities = steps.select("city_id").distinct()
    grid = cities.crossJoin(broadcast_if_bounded(spans))  # cities x spans of the calendar, whatever the traffic
    inside = (F.col("month").between(F.col("first_month"), F.col("last_month"))
              & (F.col("before").isNull() | (F.col("before") < F.col("first_month"))))
    counted = (steps.join(broadcast_if_bounded(spans), inside).groupBy("city_id", "first_month", "last_month")
               .agg(F.sum("passengers").alias("passengers"))
               .withColumnsRenamed({"city_id": "c", "first_month": "f", "last_month": "l"}))
    same = F.col("city_id").eqNullSafe(F.col("c")) & (F.col("first_month") == F.col("f")) & (F.col("last_month") == F.col("l"))
    return grid.join(counted, same, "left").select(
        "city_id", "first_month", "last_month", F.coalesce("passengers", F.lit(0)).alias("passengers"))


@tables_job
def active_passengers_by_span(tables: Tables) -> DataFrame:
    """Different passengers in every run of calendar months, per city and, with a null city, in all."""
    months = tables.calendar.select(month_start(parse_day("date")).alias("month")).dropna().distinct()
    spans = months.select(F.col("month").alias("first_month")).join(
        broadcast_if_bounded(months.select(F.col("month").alias("last_month"))), F.col("first_month") <= F.col("last_month"))
    return count_passengers(months_since_last_ride(tables), spans)


ACTIVE_PASSENGERS_BY_SPAN_SQL = f"""
WITH m AS (SELECT DISTINCT date_trunc('month', {sql_day('date')})::DATE AS month FROM dim_date
           WHERE {sql_day('date')} IS NOT NULL),
t AS (SELECT DISTINCT {sql_canonical_city()} AS city_id, passenger_id, date_trunc('month', {sql_day('date')})::DATE AS month
      FROM fact_trips WHERE passenger_id IS NOT NULL),
r AS (SELECT * FROM t SEMI JOIN m USING (month)),
a AS (SELECT * FROM r UNION ALL SELECT NULL, passenger_id, month FROM r),
s AS (SELECT c.city_id, f.month AS first_month, l.month AS last_month
      FROM (SELECT DISTINCT city_id FROM a) c CROSS JOIN m f JOIN m l ON f.month <= l.month)
SELECT s.city_id, first_month, last_month, count(DISTINCT passenger_id) AS passengers
FROM s LEFT JOIN a ON a.city_id IS NOT DISTINCT FROM s.city_id AND a.month BETWEEN first_month AND last_month
GROUP BY ALL
"""


@tables_job
def next_trip_wait(tables: Tables) -> DataFrame:
    """Share of passengers still away after so many days, per city, with waits that have not ended yet.

    The product-limit estimate: an unfinished wait counts as waiting for as long as it has lasted. Trip
    days are unique per passenger before they are put in order, so the calendar bounds each passenger.
    """
    days = tables.calendar.select(parse_day("date").alias("day")).dropna().distinct()
    last = days.agg(F.max("day")).scalar()
    ridden = (tables.trips.filter("passenger_id IS NOT NULL")
              .select(normalize_city_id("city_id").alias("city_id"), "passenger_id", parse_day("date").alias("day"))
              .join(broadcast_if_bounded(days), "day").distinct())
    again = F.lead("day").over(Window.partitionBy("city_id", "passenger_id").orderBy("day"))
    waits = ridden.select("city_id", "day", again.alias("again")).groupBy(
        "city_id", F.datediff(F.coalesce("again", last), "day").alias("days")).agg(
        F.count("*").alias("lasted"), F.count("again").alias("returned"))
    longer = Window.partitionBy("city_id").orderBy(F.desc("days"))
    known = waits.withColumn("waiting", F.sum("lasted").over(longer)).filter("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.partitionBy("city_id").orderBy("days"))
    return known.select("city_id", "days", "waiting", "returned", stayed.alias("still_away"))


NEXT_TRIP_WAIT_SQL = f"""
WITH d AS (SELECT DISTINCT {sql_day('date')} AS day FROM dim_date WHERE {sql_day('date')} IS NOT NULL),
t AS (SELECT DISTINCT {sql_canonical_city()} AS city_id, passenger_id, {sql_day('date')} AS day
      FROM fact_trips WHERE passenger_id IS NOT NULL),
w AS (SELECT city_id, day, lead(day) OVER (PARTITION BY city_id, passenger_id ORDER BY day) AS again
      FROM t SEMI JOIN d USING (day)),
l AS (SELECT city_id, coalesce(again, (SELECT max(day) FROM d)) - day AS days, again IS NOT NULL AS back FROM w),
n AS (SELECT e.city_id, e.days, (SELECT count(*) FROM l WHERE l.city_id = e.city_id AND l.days >= e.days) AS waiting, e.returned
      FROM (SELECT city_id, days, count(*) AS returned FROM l WHERE back GROUP BY ALL) e)
SELECT city_id, CAST(days AS INT) AS days, waiting, returned,
       product(1 - returned / waiting) OVER (PARTITION BY city_id ORDER BY days) AS still_away
FROM n
"""
