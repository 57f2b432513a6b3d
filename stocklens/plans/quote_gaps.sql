-- Runs of market days without a quote: missing days, grouped where they follow one another.
WITH m AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM stock_prices WHERE isodow(date) <= 5)),
t AS (SELECT ticker, min(date) AS d0, max(date) AS d1 FROM stock_prices GROUP BY ticker),
missing AS (
    SELECT ticker, m.date, i FROM t JOIN m ON m.date BETWEEN d0 AND d1
    WHERE NOT EXISTS (SELECT 1 FROM stock_prices p WHERE p.ticker = t.ticker AND p.date = m.date)
),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY ticker ORDER BY i) AS run FROM missing)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days FROM runs GROUP BY ticker, run
