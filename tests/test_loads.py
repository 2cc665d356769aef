"""Typed loads: quarantine contents, reruns, windowed appends and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows
from ridelens.functions.dates import parse_day
from ridelens.sources import increments, loaders
from ridelens.sources.catalog import register_tables
from ridelens.sources.tables import TABLE_NAMES, read_raw


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="ridelens-load-")


def test_trip_load_splits_every_row_once(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    accepted = loaders.load_trips(spark, source, target)
    rejected = loaders.quarantine(spark, target, "fact_trips")
    raw = read_raw(spark, source, "fact_trips").count()
    assert accepted.count() + rejected.count() == raw
    reasons = {r[0] for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= {"date_unparseable", "city_unknown"}
    unparsed = rejected.filter(F.col("reject_reason") == "date_unparseable")
    raw_unparsed = read_raw(spark, source, "fact_trips").filter(parse_day("date").isNull())
    assert unparsed.count() == raw_unparsed.count() > 0
    assert unparsed.filter(F.col("date").isNotNull()).count() == 0
    kept_text = unparsed.filter(F.col("source_date").isNotNull()).count()
    assert kept_text == raw_unparsed.filter(F.col("date").isNotNull()).count()


def test_trip_load_rerun_leaves_the_same_rows(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    first = loaders.load_trips(spark, source, target).collect()
    again = loaders.load_trips(spark, source, target).collect()
    assert_same_rows(again, first, "rerun")
    assert loaders.quarantine(spark, target, "fact_trips").count() == \
        read_raw(spark, source, "fact_trips").count() - len(first)


def test_target_load_rejects_every_row_of_a_repeated_key(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    loaded = loaders.load_trip_targets(spark, source, target)
    keys = loaded.groupBy("month", "city_id").count()
    assert keys.filter(F.col("count") > 1).count() == 0
    rejected = loaders.quarantine(spark, target, "monthly_target_trips")
    repeated = rejected.filter(F.col("reject_reason") == "key_repeated")
    assert repeated.count() >= 2
    per_key = repeated.groupBy("month", "city_id").count()
    assert per_key.filter(F.col("count") < 2).count() == 0


def test_rating_load_rounds_and_rejects_out_of_range(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    loaded = loaders.load_rating_targets(spark, source, target)
    assert dict(loaded.dtypes)["target_avg_passenger_rating"] == "decimal(3,2)"
    rejected = loaders.quarantine(spark, target, "city_target_passenger_rating")
    reasons = {r[0] for r in rejected.select("reject_reason").collect()}
    assert "target_out_of_range" in reasons and "city_id_too_long" in reasons


def _rows(df):
    return df.collect()


def test_windowed_appends_equal_the_batch_load(spark, data_root):
    source = f"{data_root}/odd"
    batch = _rows(loaders.load_trips(spark, source, _fresh()))
    appended = increments.append_new_trips(spark, source, target_dir=_fresh(),
                                           step=dt.timedelta(days=120))
    assert_same_rows(_rows(appended), batch, "windowed appends")


def test_append_restart_after_a_stop_neither_skips_nor_repeats(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    first, last = (read_raw(spark, source, "fact_trips")
                   .agg(F.min("ingested_at"), F.max("ingested_at")).first())
    middle = first + (last - first) / 2
    three_quarters = first + (last - first) * 3 / 4
    increments.append_new_trips(spark, source, until=middle, target_dir=target)
    # A stop after the data of the next window is written but before it is
    # committed: its files exist, the manifest does not name it.
    annotated = loaders.annotate_trips(
        increments._arrived(read_raw(spark, source, "fact_trips"), middle, three_quarters),
        read_raw(spark, source, "dim_city"))
    (annotated.withColumn("load_window", F.lit(increments._window_id(three_quarters)))
     .withColumn("outcome", loaders.outcome_of(F.col("reject_reason")))
     .write.mode("append").partitionBy("load_window", "outcome")
     .parquet(f"{target}/fact_trips"))
    resumed = increments.append_new_trips(spark, source, target_dir=target)
    batch = _rows(loaders.load_trips(spark, source, _fresh()))
    assert_same_rows(_rows(resumed), batch, "resumed appends")
    windows = increments.committed_windows(spark, target).orderBy("until").collect()
    assert [w.since for w in windows] == [None, middle]


def test_append_returns_only_its_window(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    first, last = (read_raw(spark, source, "fact_trips")
                   .agg(F.min("ingested_at"), F.max("ingested_at")).first())
    middle = first + (last - first) / 2
    increments.append_new_trips(spark, source, until=middle, target_dir=target)
    later = increments.append_new_trips(spark, source, since=middle, until=last,
                                        target_dir=target)
    expected = (loaders.load_trips(spark, source, _fresh())
                .filter(F.col("ingested_at") > F.lit(middle.isoformat()).cast("timestamp_ntz")))
    assert_same_rows(_rows(later), _rows(expected), "second window")


def test_register_tables_rerun_replaces(spark, data_root):
    source = f"{data_root}/odd"
    location = _fresh()
    first = {r.table_name: r.row_count
             for r in register_tables(spark, source, "rides_test", location).collect()}
    again = {r.table_name: r.row_count
             for r in register_tables(spark, source, "rides_test", location).collect()}
    assert first == again and set(first) == set(TABLE_NAMES)
    names = {t.name for t in spark.catalog.listTables("rides_test")}
    assert names == set(TABLE_NAMES)
    assert first["fact_trips"] == read_raw(spark, source, "fact_trips").count()


def test_built_calendar_round_trips_the_loaded_calendar(spark, data_root):
    from ridelens.plans.builders import build_calendar

    source = f"{data_root}/sf0.01"
    loaded = loaders.load_calendar(spark, source, _fresh())
    assert_same_rows(build_calendar(spark, source).collect(), loaded.collect(), "calendar")
    longer = build_calendar(spark, source, end="2025-01-31")
    assert longer.count() == loaded.count() + 31


def test_append_of_a_window_before_any_arrival_is_empty(spark, data_root):
    source, target = f"{data_root}/odd", _fresh()
    first = read_raw(spark, source, "fact_trips").agg(F.min("ingested_at")).first()[0]
    early = increments.append_new_trips(spark, source, until=first - dt.timedelta(days=1),
                                        target_dir=target)
    assert early.count() == 0
    assert increments.committed_windows(spark, target).count() == 1
