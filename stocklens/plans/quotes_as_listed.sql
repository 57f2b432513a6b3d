-- Current quotes with the names and sectors of the latest export up to their day.
WITH v AS (
    SELECT ticker, date, close, volume,
           row_number() OVER (PARTITION BY ticker, date ORDER BY recorded_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST) AS n
    FROM stock_prices
),
e AS (SELECT DISTINCT ticker, snapshot_date FROM listing_snapshots),
q AS (
    SELECT v.ticker, v.date, close, volume, snapshot_date
    FROM (SELECT * FROM v WHERE n = 1) v ASOF LEFT JOIN e ON v.ticker = e.ticker AND v.date >= e.snapshot_date
),
s AS (SELECT DISTINCT ticker, snapshot_date, coalesce(name, '') AS name, coalesce(sector, '') AS sector FROM listing_snapshots)
SELECT q.ticker, date, close, volume, name, sector, q.snapshot_date
FROM q LEFT JOIN s ON q.ticker = s.ticker AND q.snapshot_date = s.snapshot_date
