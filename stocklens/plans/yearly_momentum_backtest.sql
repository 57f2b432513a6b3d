-- The next year's changes of each year's best tenth of tickers.
WITH q AS (SELECT ticker, year(date) AS y, date, close FROM stock_prices WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL),
b AS (SELECT *, min(date) OVER (PARTITION BY ticker, y) AS d0, max(date) OVER (PARTITION BY ticker, y) AS d1 FROM q),
e AS (SELECT ticker, y, min(close) FILTER (date = d0) AS c0, max(close) FILTER (date = d1) AS c1 FROM b GROUP BY ticker, y),
t AS (SELECT ticker, y, (c1 - c0) / c0 * 100 AS chg FROM e WHERE c0 <> 0),
r AS (
    SELECT *, row_number() OVER (PARTITION BY y ORDER BY chg DESC, ticker) AS place, count(*) OVER (PARTITION BY y) AS n FROM t
),
p AS (SELECT ticker, y + 1 AS y FROM r WHERE place <= ceil(n / 10) AND y BETWEEN 2008 AND 2017)
SELECT CAST(p.y AS INTEGER) AS year, count(*) AS n_picked, count(t.chg) AS n_held, avg(t.chg) AS picked_change_pct,
       (SELECT avg(chg) FROM t AS m WHERE m.y = p.y) AS market_change_pct
FROM p LEFT JOIN t ON t.ticker = p.ticker AND t.y = p.y GROUP BY p.y
