-- The ticker ranking for three periods.
WITH p(s, e) AS (VALUES (DATE '2008-09-15', DATE '2009-03-09'), (DATE '2009-01-02', DATE '2014-06-30'), (DATE '2018-12-24', DATE '2019-12-31')),
q AS (
    SELECT s, e, ticker, close, volume, date FROM stock_prices JOIN p ON date >= s AND date <= e
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
),
b AS (
    SELECT *, min(date) OVER (PARTITION BY s, ticker) AS d0, max(date) OVER (PARTITION BY s, ticker) AS d1 FROM q
),
g AS (
    SELECT s, e, ticker, min(close) FILTER (date = d0) AS c0, max(close) FILTER (date = d1) AS c1,
           min(close) AS lo, max(close) AS hi, avg(volume) AS v
    FROM b GROUP BY s, e, ticker
)
SELECT s AS period_start, e AS period_end, ticker,
       CAST(trunc(CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END) AS BIGINT) AS change_pct,
       lo AS min_close, hi AS max_close, v AS avg_volume
FROM g ORDER BY s, change_pct DESC NULLS LAST, ticker
