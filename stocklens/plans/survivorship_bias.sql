-- Mean yearly change of the tickers listed at a year's start, and of those that are in the last export.
WITH q AS (
    SELECT ticker, close, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL AND year(date) BETWEEN 2008 AND 2018
),
b AS (SELECT ticker, year, min(date) AS d0, max(date) AS d1 FROM q GROUP BY ALL),
ty AS (
    SELECT q.ticker, q.year, min(close) FILTER (date = d0) AS c0, max(close) FILTER (date = d1) AS c1
    FROM q JOIN b USING (ticker, year) GROUP BY ALL
),
m AS (
    SELECT DISTINCT ticker, year(snapshot_date) AS year FROM listing_snapshots
    WHERE snapshot_date IN (SELECT min(snapshot_date) FROM listing_snapshots GROUP BY year(snapshot_date))
),
l AS (SELECT DISTINCT ticker FROM listing_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_snapshots)),
c AS (
    SELECT year, (c1 - c0) / c0 * 100 AS change, ty.ticker IN (FROM l) AS survived
    FROM ty JOIN m USING (ticker, year) WHERE c0 <> 0
)
SELECT year, count(*) AS n_listed, avg(change) AS listed_change_pct, count(*) FILTER (survived) AS n_survivors,
       avg(change) FILTER (survived) AS survivor_change_pct
FROM c GROUP BY year
