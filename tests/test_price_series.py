"""Market phases and similar paths against direct searches, and monthly risk by hand. All prices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from stocklens.plans.patterns import ticker_market_risk
from stocklens.plans.price_series import bull_bear_phases, phases, similar_price_paths
from tests.rows import day, price_rows

START = dt.date(2010, 1, 1)


def date_of(place: int) -> str:
    return str(START + dt.timedelta(days=place))


def searched_phases(closes: list[float]) -> list[tuple]:
    """Phases found by looking for every turn again from its extreme."""
    def turn(start: int, kind: str, shown: int = -1) -> tuple[int, int] | None:
        """The next turn into a phase of this kind after place ``shown``: where it shows, and its extreme since ``start``."""
        for i in range(max(start, shown + 1), len(closes)):
            so_far = closes[start : i + 1]
            extreme = max(so_far) if kind == "bear" else min(so_far)
            if closes[i] <= 0.8 * extreme if kind == "bear" else closes[i] >= 1.2 * extreme:
                return i, start + so_far.index(extreme)
        return None

    first = min((found, kind) for kind in ("bear", "bull") if (found := turn(0, kind)) or (found := (len(closes), 0)))
    if first[0][0] == len(closes):
        return []
    (shown, start), kind = first
    rows = []
    while True:
        other = "bull" if kind == "bear" else "bear"
        found = turn(start, other, shown)
        rows.append((kind, start, closes[start], *((found[1], closes[found[1]]) if found else (None, None))))
        if not found:
            return rows
        (shown, start), kind = found, other


def test_phases_equal_a_repeated_search():
    rng = random.Random(8)
    for _ in range(300):
        closes = [rng.choice([80.0, 96.0, 100.0, 120.0, 125.0, rng.uniform(60, 160)]) for _ in range(rng.randrange(40))]
        assert list(phases(list(range(len(closes))), closes)) == searched_phases(closes)


def test_phases_of_quotes(spark):
    closes = [100.0, 110.0, 110.0, 88.0, None, 70.0, 84.0, float("nan"), 90.0]
    quotes = [("T", date_of(i), close) for i, close in enumerate(closes)] * 2 + [("FLAT", date_of(i), 5.0) for i in range(4)] + [("ONE", date_of(0), 5.0)]
    found = sorted(tuple(row) for row in bull_bear_phases(price_rows(spark, quotes)).collect())
    assert found == [
        ("T", "bear", day(date_of(1)), 110.0, day(date_of(5)), 70.0, pytest.approx(-400 / 11)),
        ("T", "bull", day(date_of(5)), 70.0, None, None, None),
    ]


def test_similar_paths_equal_a_search_of_every_path(spark):
    rng = random.Random(5)
    series = {t: [rng.uniform(50, 150) for _ in range(rng.choice([7, 30, 60]))] for t in ("A", "B", "C", "D", "E")}
    series["GIVEN"] = [rng.uniform(50, 150) for _ in range(60)]
    series["TWICE"] = [2 * close for close in series["A"]]
    prices = price_rows(spark, [(t, date_of(i), close) for t, closes in series.items() for i, close in enumerate(closes)])
    end, length, ahead = 55, 5, 3
    changes = lambda path: [(close - path[0]) / path[0] * 100 for close in path]
    given = changes(series["GIVEN"][end - length + 1 : end + 1])
    best = []
    for ticker, closes in series.items():
        paths = [
            (round(math.sqrt(statistics.fmean((a - b) ** 2 for a, b in zip(changes(closes[i : i + length]), given))), 6), i)
            for i in range(len(closes) - length + 1)
            if i + length - 1 < end - length + 1
        ]
        if paths:
            distance, i = min(paths)
            last = i + length - 1
            after = (closes[last + ahead] - closes[last]) / closes[last] * 100 if last + ahead < len(closes) else None
            best.append((distance, ticker, day(date_of(i)), day(date_of(last)), after))
    expected = [(n + 1, t, a, b, pytest.approx(d), after and pytest.approx(after)) for n, (d, t, a, b, after) in enumerate(sorted(best)[:4])]
    found = similar_price_paths(prices, "GIVEN", date_of(end), length, ahead, 4).collect()
    assert [tuple(row) for row in found] == expected
    assert similar_price_paths(prices, "GIVEN", date_of(3), length).count() == 0
    assert similar_price_paths(prices, "NONE", date_of(50), length).count() == 0


def test_market_risk_of_a_ticker_that_doubles_the_market(spark):
    rng = random.Random(6)
    months = [f"{2010 + m // 12}-{m % 12 + 1:02}-15" for m in range(30)]
    returns = [rng.uniform(-0.2, 0.2) for _ in months[1:]]
    rows = []
    for ticker, factor in (("ONE", 1.0), ("TWO", 2.0), ("ZERO", 0.0)):
        close = 100.0
        for month, change in zip(months, [0.0, *returns]):
            close *= 1 + factor * change
            rows += [(ticker, month, close)] * 2
    rows += [("SHORT", month, 5.0) for month in months[:24]]
    found = {row["ticker"]: row for row in ticker_market_risk(price_rows(spark, rows)).collect()}
    assert set(found) == {"ONE", "TWO", "ZERO"}
    assert found["TWO"]["beta"] == pytest.approx(2 * found["ONE"]["beta"])
    assert found["TWO"]["volatility"] == pytest.approx(2 * statistics.stdev(returns) * math.sqrt(12))
    worst = min(returns)
    assert found["ONE"]["worst_return"] == pytest.approx(worst) and found["ONE"]["n_months"] == 29
    assert found["ONE"]["worst_month"] == day(months[returns.index(worst) + 1]).replace(day=1)
    assert found["ZERO"]["worst_return"] == 0 and found["ZERO"]["worst_month"] == day(months[1]).replace(day=1)
