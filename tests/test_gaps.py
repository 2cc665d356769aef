"""Shared passengers, mistyped city ids and missing targets, against plain computations. Small rows are made up."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from conftest import assert_same_rows, duck
from ridelens.plans.city_ids import match_city_ids
from ridelens.plans.completion import complete_trip_targets, fit_to_totals
from ridelens.plans.sharing import SHARED_PASSENGERS_EXACT, shared_passengers

CELLS = "row string, col string, value int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_that_hold_all_passengers_count_exactly(spark, data_root, folder):
    found = shared_passengers(spark, f"{data_root}/{folder}").drop("error").collect()
    assert_same_rows(found, duck(f"{data_root}/{folder}").execute(SHARED_PASSENGERS_EXACT).fetchall(), folder)


def test_small_sketches_stay_within_their_error(spark, data_root):
    rows = shared_passengers(spark, f"{data_root}/sf0.01", lg_k=8).collect()
    exact = {r[:3]: r[3] for r in duck(f"{data_root}/sf0.01").execute(SHARED_PASSENGERS_EXACT).fetchall()}
    months = [(r["passengers"] - exact[r["kind"], r["one"], r["other"]], r["error"]) for r in rows if r["kind"] == "month"]
    off = np.array([gap / error for gap, error in months if error])
    assert len(off) > 100 and abs(off).max() < 5 and np.sqrt((off ** 2).mean()) < 1.5


def test_ids_one_edit_away_are_found_and_no_others(spark):
    known = ["AB12", "AB13", "XY99", "", None]
    typed = ["AB1", "XY9", "XY999", "XZ99", "YX99", "AB14", "QQ00", "A", "XY99" * 1000, None]
    found = match_city_ids(spark.createDataFrame([(t,) for t in typed], "city_id string"),
                           spark.createDataFrame([(k,) for k in known], "city_id string"))
    assert {r["city_id"]: r["candidates"] for r in found.collect()} == {
        "AB1": ["AB12", "AB13"], "XY9": ["XY99"], "XY999": ["XY99"], "XZ99": ["XY99"], "YX99": [], "AB14": ["AB12", "AB13"],
        "QQ00": [], "A": [""], "XY99" * 1000: [], None: []}


def test_missing_cells_of_a_product_table_come_back(spark):
    whole = {(r, c): a * b for r, a in zip("abc", (1, 2, 5)) for c, b in zip("wxyz", (10, 20, 0, 40))}
    rows = [(r, c, None if (r, c) in (("a", "w"), ("c", "z")) else v) for (r, c), v in whole.items()]
    rows += [("none", c, None) for c in "wxyz"]
    fitted = fit_to_totals(spark.createDataFrame(rows, CELLS), "row", "col", "value").collect()
    for r in fitted:
        if r["row"] == "none":
            assert r["fitted"] is None
        else:
            assert r["fitted"] == pytest.approx(whole[r["row"], r["col"]], abs=1e-5)
    assert fit_to_totals(spark.createDataFrame([], CELLS), "row", "col", "value").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_completed_targets_meet_all_totals(spark, data_root, folder):
    rows = complete_trip_targets(spark, f"{data_root}/{folder}").collect()
    assert len({(r["city_id"], r["month"]) for r in rows}) == len(rows)
    for key in ("city_id", "month"):
        given, fitted = defaultdict(float), defaultdict(float)
        for r in rows:
            if r["given"] is not None:
                given[r[key]] += r["given"]
                fitted[r[key]] += r["fitted"]
        assert given and all(fitted[k] == pytest.approx(given[k], rel=1e-6) for k in given)
    with_targets = {r["city_id"] for r in rows if r["given"] is not None}
    assert all((r["target_trips"] is None) == (r["city_id"] not in with_targets) for r in rows)
