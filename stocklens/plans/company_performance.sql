-- Companies ranked by the mean of their tickers' 2008-2018 changes, cut toward zero.
WITH q AS (
    SELECT ticker, close, date FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
b AS (SELECT ticker, min(date) AS d0, max(date) AS d1 FROM q GROUP BY ticker),
f AS (SELECT q.ticker, min(q.close) AS c0 FROM q JOIN b ON q.ticker = b.ticker AND q.date = b.d0 GROUP BY q.ticker),
l AS (SELECT q.ticker, max(q.close) AS c1 FROM q JOIN b ON q.ticker = b.ticker AND q.date = b.d1 GROUP BY q.ticker),
t AS (SELECT f.ticker, CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END AS chg FROM f JOIN l ON f.ticker = l.ticker),
nm AS (SELECT DISTINCT ticker, coalesce(name, '') AS name FROM stock_listings)
SELECT name, CAST(trunc(avg(chg)) AS BIGINT) AS change_pct, count(*) AS n_tickers
FROM t JOIN nm ON t.ticker = nm.ticker
GROUP BY name
ORDER BY change_pct DESC NULLS LAST, name
