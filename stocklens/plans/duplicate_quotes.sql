-- Ticker-dates delivered more than once and how their versions differ.
SELECT ticker, date, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ticker, open, close, adj_close, low, high, volume, date, recorded_at
                              FROM stock_prices s2 WHERE s2.ticker = s.ticker AND s2.date = s.date)) AS n_distinct_rows,
       count(DISTINCT close) AS n_closes,
       min(close) FILTER (WHERE NOT isnan(close)) AS min_close,
       max(close) FILTER (WHERE NOT isnan(close)) AS max_close,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM stock_prices s
GROUP BY ticker, date
HAVING count(*) > 1
