-- Mean yearly change per company name and year, cut toward zero.
WITH q AS (
    SELECT ticker, close, volume, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '1900-01-01' AND DATE '2999-12-31'
),
b AS (
    SELECT ticker, year, min(date) AS d0, max(date) AS d1, sum(volume) AS vs, sum(close) AS cs, count(*) AS n
    FROM q GROUP BY ticker, year
),
f AS (SELECT q.ticker, q.year, min(q.close) AS c0 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d0 GROUP BY q.ticker, q.year),
l AS (SELECT q.ticker, q.year, max(q.close) AS c1 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d1 GROUP BY q.ticker, q.year),
ty AS (
    SELECT b.ticker, b.year, vs, cs, n, c0, c1,
           CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END AS chg
    FROM b JOIN f ON b.ticker = f.ticker AND b.year = f.year JOIN l ON b.ticker = l.ticker AND b.year = l.year
),
nm AS (SELECT DISTINCT ticker, coalesce(name, '') AS name FROM stock_listings)
SELECT name, year, CAST(trunc(avg(chg)) AS BIGINT) AS change_pct, count(chg) AS n_tickers
FROM ty JOIN nm ON ty.ticker = nm.ticker
GROUP BY name, year
