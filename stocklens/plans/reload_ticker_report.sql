-- Reading the stored ranking report back gives exactly the ranking.
WITH q AS (
    SELECT ticker, close, volume, date FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
b AS (
    SELECT ticker, min(date) AS d0, max(date) AS d1, min(close) AS min_close,
           max(close) AS max_close, avg(volume) AS avg_volume
    FROM q GROUP BY ticker
),
f AS (SELECT q.ticker, min(q.close) AS c0 FROM q JOIN b ON q.ticker = b.ticker AND q.date = b.d0 GROUP BY q.ticker),
l AS (SELECT q.ticker, max(q.close) AS c1 FROM q JOIN b ON q.ticker = b.ticker AND q.date = b.d1 GROUP BY q.ticker)
SELECT b.ticker,
       CAST(trunc(CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END) AS BIGINT) AS change_pct,
       min_close, max_close, avg_volume
FROM b JOIN f ON b.ticker = f.ticker JOIN l ON b.ticker = l.ticker
ORDER BY change_pct DESC NULLS LAST, ticker
