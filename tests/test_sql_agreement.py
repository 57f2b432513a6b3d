"""Every analysis that has a SQL statement returns the same rows as DuckDB.

Runs on the smallest scale and on the folder of odd rows (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import pytest

from stocklens.plans import queries, sql_names, sql_text
from tests.conftest import assert_same_rows, data_dir, duck_rows

ORDERED = {"ticker_performance", "ticker_performance_floor", "company_performance", "ticker_performance_window"}
#: Chained over thousands of days, so large values differ in their last digits.
CHAINED = {"sector_daily_index"}


def _query(name):
    fn = getattr(queries, name, None)
    if fn is None:
        pytest.skip(f"{name} runs outside the table registry")
    return fn


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(sql_names()) - CHAINED))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = _query(name)(spark, folder)
    expected = duck_rows(sql_text(name), folder)
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_index_matches_sql(spark, scale):
    folder = data_dir(scale)
    found = sorted(tuple(r) for r in queries.sector_daily_index(spark, folder).collect())
    expected = sorted(duck_rows(sql_text("sector_daily_index"), folder))
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3:] for r in found] == [pytest.approx(r[3:], rel=1e-11) for r in expected]
    assert spark.sql("SELECT count(DISTINCT sector) FROM sector_quotes").first()[0] == len({r[0] for r in found})
