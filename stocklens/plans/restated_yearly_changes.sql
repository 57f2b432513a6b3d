-- Yearly changes from the rows recorded before February of the next year, and from all rows, where they differ.
WITH r AS (
    SELECT *, CAST(year(date) AS INTEGER) AS year FROM stock_prices
),
u AS (
    SELECT 'all' AS rows_used, * FROM r
    UNION ALL
    SELECT 'published', * FROM r WHERE recorded_at < CAST(make_date(year + 1, 2, 1) AS TIMESTAMP)
),
v AS (
    SELECT *, row_number() OVER (PARTITION BY rows_used, ticker, date ORDER BY recorded_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST) AS n FROM u
),
q AS (SELECT * FROM v WHERE n = 1 AND close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL),
c AS (
    SELECT rows_used, ticker, year, (arg_max(close, date) - arg_min(close, date)) / nullif(arg_min(close, date), 0) * 100 AS change FROM q GROUP BY ALL
),
p AS (
    SELECT ticker, year, max(change) FILTER (rows_used = 'published') AS published_change_pct, max(change) FILTER (rows_used = 'all') AS current_change_pct
    FROM c GROUP BY ALL
)
FROM p WHERE published_change_pct IS DISTINCT FROM current_change_pct
