"""Every query that has a SQL statement returns exactly the statement's rows.

The statements run on DuckDB over the same raw files, once on a generated
scale and once on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from ridelens.oracles import oracle_statements

CASES = oracle_statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, folder, name):
    report, sql = CASES[name]
    source = f"{data_root}/{folder}"
    df = report(spark, source)
    expected = duck(source).execute(sql)
    assert [c[0] for c in expected.description] == df.columns
    assert_same_rows(df.collect(), expected.fetchall(), f"{name} on {folder}")
