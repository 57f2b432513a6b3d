"""The main results have the documented column names and types."""

from __future__ import annotations

import pytest

from stocklens import schemas
from stocklens.plans import queries
from tests.conftest import data_dir


def _shape(df):
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _ddl_shape(spark, ddl):
    return _shape(spark.createDataFrame([], ddl))


@pytest.mark.parametrize(
    "name, ddl",
    [
        ("ticker_performance", schemas.RANKING),
        ("ticker_performance_floor", schemas.RANKING),
        ("ticker_performance_current", schemas.RANKING),
        ("sector_yearly_trend", schemas.GROUP_TREND.format(group="sector")),
        ("industry_yearly_trend", schemas.GROUP_TREND.format(group="industry")),
        ("exchange_yearly_trend", schemas.GROUP_TREND.format(group="exchange")),
        ("company_yearly_trend", schemas.GROUP_TREND.format(group="name")),
        ("same_trend_companies", schemas.TREND_GROUPS),
        ("same_trend_companies_by_ticker", schemas.TREND_GROUPS),
        ("read_listings", "file_name string, line_no bigint, " + schemas.LISTINGS),
        ("read_prices_required", "file_name string, line_no bigint, " + schemas.QUOTES),
    ],
)
def test_result_shapes(spark, name, ddl):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    assert _shape(df) == _ddl_shape(spark, ddl)
