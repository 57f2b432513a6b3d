-- Whole-percent change (cut toward zero), close range and mean volume per ticker and year.
WITH q AS (
    SELECT ticker, close, volume, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
),
b AS (
    SELECT ticker, year, min(date) AS d0, max(date) AS d1, min(close) AS min_close,
           max(close) AS max_close, avg(volume) AS avg_volume
    FROM q GROUP BY ticker, year
),
f AS (SELECT q.ticker, q.year, min(q.close) AS c0 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d0 GROUP BY q.ticker, q.year),
l AS (SELECT q.ticker, q.year, max(q.close) AS c1 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d1 GROUP BY q.ticker, q.year)
SELECT b.ticker, b.year,
       CAST(trunc(CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END) AS BIGINT) AS change_pct,
       min_close, max_close, avg_volume
FROM b JOIN f ON b.ticker = f.ticker AND b.year = f.year JOIN l ON b.ticker = l.ticker AND b.year = l.year
