-- Per ticker and calendar year: endpoints, unrounded change and totals over usable rows.
WITH q AS (
    SELECT ticker, close, volume, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
),
b AS (
    SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
           CAST(sum(volume) AS BIGINT) AS volume_sum, sum(close) AS close_sum, count(*) AS n_rows
    FROM q GROUP BY ticker, year
),
f AS (SELECT q.ticker, q.year, min(q.close) AS first_close FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.first_date GROUP BY q.ticker, q.year),
l AS (SELECT q.ticker, q.year, max(q.close) AS last_close FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.last_date GROUP BY q.ticker, q.year)
SELECT b.ticker, b.year, first_date, last_date, first_close, last_close,
       CASE WHEN first_close = 0 THEN NULL ELSE (last_close - first_close) / first_close * 100 END AS change_pct,
       volume_sum, close_sum, n_rows
FROM b JOIN f ON b.ticker = f.ticker AND b.year = f.year JOIN l ON b.ticker = l.ticker AND b.year = l.year
