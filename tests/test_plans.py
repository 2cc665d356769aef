"""Plan properties that keep the reports cheap on large inputs, read from ``explain``."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridelens.jobs import DATED_REPORTS, REPORTS
from ridelens.plans import approx, builders, quality
from ridelens.sources.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _trip_scans(plan: str) -> int:
    return sum(1 for line in plan.splitlines()
               if line.startswith("Location:") and "fact_trips" in line)


ALL_REPORTS = {**REPORTS, **DATED_REPORTS}


@pytest.mark.parametrize("name", sorted(ALL_REPORTS))
def test_report_reads_trips_at_most_once_and_never_pairs_all_rows(spark, data_root, name):
    plan = _plan(ALL_REPORTS[name](Tables(spark, f"{data_root}/sf0.001")))
    assert _trip_scans(plan) <= 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_over_the_stored_rollup_never_read_trips(spark, data_root, tmp_path):
    tables = Tables(spark, f"{data_root}/sf0.001").with_trip_days(str(tmp_path / "days"))
    for name, report in ALL_REPORTS.items():
        assert _trip_scans(_plan(report(tables))) == 0, name


def test_top_passengers_limit_each_city_before_the_shuffle(spark, data_root):
    plan = _plan(approx.top_passengers_per_city(spark, f"{data_root}/sf0.001"))
    tree = plan.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2


def test_filters_and_columns_reach_the_trip_scan(spark, data_root):
    plan = _plan(builders.build_passenger_summary(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(passenger_id)]" in plan
    plan = _plan(quality.ingestion_lag_profile(spark, f"{data_root}/sf0.001"))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema:")][0]
    assert schema == "ReadSchema: struct<date:string,ingested_at:timestamp_ntz>"
