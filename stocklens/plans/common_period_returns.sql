-- Changes between each year's first and last weekday with a usable quote.
WITH q AS (SELECT ticker, date, close FROM stock_prices WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL),
p AS (SELECT min(date) AS s, max(date) AS e FROM q WHERE isodow(date) <= 5 GROUP BY year(date)),
a AS (SELECT s, e, ticker, min(close) AS c0 FROM p JOIN q ON date = s GROUP BY ALL),
z AS (SELECT s, e, ticker, max(close) AS c1 FROM p JOIN q ON date = e GROUP BY ALL)
SELECT s AS period_start, e AS period_end, ticker, c0 AS start_close, c1 AS end_close,
       CASE WHEN c0 <> 0 THEN (c1 - c0) / c0 * 100 END AS change_pct
FROM a FULL JOIN z USING (s, e, ticker)
