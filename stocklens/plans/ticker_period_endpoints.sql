-- First and last date per ticker in 2008-2018, the close on each and the rows on each.
WITH q AS (
    SELECT ticker, close, date FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
b AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM q GROUP BY ticker),
f AS (SELECT q.ticker, min(q.close) AS first_close, count(*) AS n_first FROM q JOIN b ON q.ticker = b.ticker AND q.date = b.first_date GROUP BY q.ticker),
l AS (SELECT q.ticker, max(q.close) AS last_close, count(*) AS n_last FROM q JOIN b ON q.ticker = b.ticker AND q.date = b.last_date GROUP BY q.ticker)
SELECT b.ticker, first_date, first_close, n_first, last_date, last_close, n_last
FROM b JOIN f ON b.ticker = f.ticker JOIN l ON b.ticker = l.ticker
