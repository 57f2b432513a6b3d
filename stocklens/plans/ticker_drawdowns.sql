-- The deepest fall of each ticker's current closes in 2008-2018, by looking back from every day.
WITH c AS (
    SELECT ticker, date, close FROM stock_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY recorded_at DESC NULLS LAST, close DESC NULLS LAST) = 1
),
q AS (SELECT * FROM c WHERE isfinite(close) AND close > 0 AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'),
h AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS high FROM q),
t AS (
    SELECT *, (close - high) / high * 100 AS fall FROM h
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall, date) = 1
)
SELECT ticker, fall AS drawdown_pct,
       CASE WHEN fall < 0 THEN (SELECT max(q.date) FROM q WHERE q.ticker = t.ticker AND q.date < t.date AND q.close = t.high) END AS peak_date,
       CASE WHEN fall < 0 THEN high END AS peak_close,
       CASE WHEN fall < 0 THEN date END AS trough_date,
       CASE WHEN fall < 0 THEN close END AS trough_close,
       CASE WHEN fall < 0 THEN (SELECT min(q.date) FROM q WHERE q.ticker = t.ticker AND q.date > t.date AND q.close >= t.high) END AS recovery_date
FROM t
