-- Days on which the 50-quote mean close crossed the 200-quote mean.
WITH c AS (
    SELECT ticker, date, close FROM stock_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY recorded_at DESC NULLS LAST, close DESC NULLS LAST) = 1
),
q AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i FROM c WHERE isfinite(close) AND close > 0),
m AS (
    SELECT ticker, date, i,
           avg(close) OVER (PARTITION BY ticker ORDER BY i ROWS 49 PRECEDING) AS mean_50,
           avg(close) OVER (PARTITION BY ticker ORDER BY i ROWS 199 PRECEDING) AS mean_200
    FROM q
),
s AS (
    SELECT *, CASE WHEN mean_50 > mean_200 THEN 'up' ELSE 'down' END AS signal FROM m
    WHERE i >= 200 AND abs(mean_50 - mean_200) > 0.000000001 * mean_200
)
SELECT ticker, date, signal, mean_50, mean_200 FROM s
QUALIFY signal <> lag(signal) OVER (PARTITION BY ticker ORDER BY date)
