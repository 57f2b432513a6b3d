"""Stored trading totals: exact sums at every level, bounded estimates, and batches that count once. All rows are made up."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from stocklens.operators.staging import new_folder
from stocklens.plans.activity_totals import activity_totals, extend_activity, stored_activity
from stocklens.sources.published import publish, read_published
from tests.rows import price_rows


def test_totals_in_several_batches(spark):
    rng = random.Random(3)
    tickers = [f"T{i}" for i in range(60)]
    rows = [(rng.choice(tickers[: 1 + i % 60]), f"{2010 + i % 2}-03-0{1 + i % 9}", rng.choice([1.0, 2.0, None]), rng.choice([None, rng.randrange(10**6)])) for i in range(5000)]
    triples = [(t, f"S{i % 3}", None if i % 7 == 0 else f"I{i % 5}") for i, t in enumerate(tickers[:50])] + [("T1", "S1", "OTHER"), ("T2", None, None)]
    listings = spark.createDataFrame(triples * 2, "ticker string, sector string, industry string")
    expected = defaultdict(list)
    for ticker, date, close, volume in rows:
        for _, sector, industry in {t for t in triples if t[0] == ticker and close is not None and volume is not None}:
            names = (sector or "", industry or "", ticker)
            for level, finest in (("all", 0), ("sector", 1), ("industry", 2), ("ticker", 3)):
                expected[int(date[:4]), level, *names[:finest], *[None] * (3 - finest)].append((volume, ticker))
    root = new_folder(spark, "activity")
    for version, batch in enumerate([rows[:2000], rows[2000:2100], rows[2100:]]):
        for _ in range(2):
            extend_activity(price_rows(spark, batch), root, version)
    found = {tuple(row[:5]): tuple(row[5:]) for row in activity_totals(stored_activity(spark, root), listings).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        n_rows, volume_sum, n_tickers, median = found[key]
        volumes = sorted(volume for volume, _ in values)
        assert (n_rows, volume_sum) == (len(values), Decimal(sum(volumes)))
        assert n_tickers == pytest.approx(len({ticker for _, ticker in values}), rel=0.1)
        exact = volumes[(len(volumes) - 1) // 2]
        off = min(abs(i - volumes.index(exact)) for i, volume in enumerate(volumes) if volume == median)
        assert off <= math.ceil(len(volumes) / 100)


def test_readers_see_the_last_complete_version(spark):
    root = new_folder(spark, "published")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    publish(spark.range(3), root, 0)
    spark.range(9).write.parquet(f"{root}/version-1")  # written by a job that stopped before announcing it
    assert read_published(spark, root).count() == 3
    publish(spark.range(5), root, 1)
    publish(spark.range(7), root, 1)
    publish(spark.range(8), root, 0)
    assert read_published(spark, root).count() == 5
