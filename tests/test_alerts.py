"""Alerts for silent tickers don't depend on how the feed is cut into batches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from stocklens.operators.staging import stage
from stocklens.streaming.alerts import merge_signs
from tests.rows import PRICES, price_rows
from tests.test_plans import plan_text

DAYS = dt.timedelta(days=1)


def expected_alerts(rows: list[tuple]) -> set[tuple]:
    signs = defaultdict(list)
    for ticker, date, recorded in rows:
        signs[ticker].append((recorded, date))
    now, found = max(row[2] for row in rows), set()
    for ticker, seen in signs.items():
        times = sorted({recorded for recorded, _ in seen})
        for time, following in zip(times, [*times[1:], None]):
            if (following or now) - time > 30 * DAYS:
                found.add((ticker, time, max(date for recorded, date in seen if recorded <= time), following))
    return found


def test_alerts_in_batches(spark):
    rng = random.Random(2)
    start = dt.datetime(2015, 1, 1, 8)
    rows = []
    for ticker in "ABCDE":
        time = start
        for _ in range(25):
            time += rng.choice([0 * DAYS, dt.timedelta(minutes=1), DAYS, 29 * DAYS, 30 * DAYS, 30 * DAYS + dt.timedelta(seconds=1), 90 * DAYS])
            rows.append((ticker, (time - rng.choice([0, 3, 200]) * DAYS).date(), time))
    rows = sorted(rows + rows[:20] + [("HOT", start.date(), start + i * dt.timedelta(seconds=1)) for i in range(500)], key=lambda row: row[2])
    for cuts in ([], [40, 41, 300, 560]):
        known = None
        for begin, end in zip([0, *cuts], [*cuts, len(rows)]):
            batch = [(ticker, None, None, None, None, None, None, date, recorded) for ticker, date, recorded in rows[begin:end]]
            known = stage(merge_signs(known, spark.createDataFrame(batch, PRICES)), "signs")
        found = known.filter("silent").select("ticker", "seen", "last_date", "resumed_at").collect()
        assert {tuple(row) for row in found} == expected_alerts(rows) and len(found) == len(expected_alerts(rows))


def test_signs_are_found_once_for_each_batch(spark):
    batch = price_rows(spark, [("A", "2015-01-05", 1.0), ("A", "2015-01-05", 1.0), (None, "2015-01-06", None), ("B", "2015-03-02", 1.0)])
    found = merge_signs(None, batch)
    assert {(row.ticker, row.silent) for row in found.collect()} == {("A", True), (None, True), ("B", False)}
    plan = plan_text(found)
    assert "Window" not in plan and "hashpartitioning" not in plan
    assert merge_signs(None, batch.limit(0)).collect() == []
