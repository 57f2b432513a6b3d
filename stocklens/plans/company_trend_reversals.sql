-- Years whose mean company change has the opposite sign of both neighbours, by self-joins.
WITH q AS (SELECT ticker, year(date) AS y, date, close FROM stock_prices WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL),
b AS (SELECT *, min(date) OVER (PARTITION BY ticker, y) AS d0, max(date) OVER (PARTITION BY ticker, y) AS d1 FROM q),
e AS (SELECT ticker, y, min(close) FILTER (date = d0) AS c0, max(close) FILTER (date = d1) AS c1 FROM b GROUP BY ticker, y),
t AS (SELECT ticker, y, (c1 - c0) / c0 * 100 AS chg FROM e WHERE c0 <> 0),
g AS (SELECT DISTINCT ticker, coalesce(name, '') AS name FROM stock_listings),
m AS (SELECT name, y, avg(chg) AS chg FROM t JOIN g USING (ticker) GROUP BY name, y),
s AS (SELECT *, CASE WHEN abs(chg) <= 0.000000001 THEN 0 ELSE sign(chg) END AS s FROM m)
SELECT c.name, CAST(c.y AS INTEGER) AS year, a.chg AS change_before, c.chg AS change_pct, z.chg AS change_after
FROM s AS c JOIN s AS a ON a.name = c.name AND a.y = c.y - 1 JOIN s AS z ON z.name = c.name AND z.y = c.y + 1
WHERE c.s * a.s = -1 AND c.s * z.s = -1
