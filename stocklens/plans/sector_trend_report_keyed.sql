-- The sector yearly trend as 'sector,year<TAB>volume,change,close' lines.
WITH q AS (
    SELECT ticker, close, volume, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
b AS (
    SELECT ticker, year, min(date) AS d0, max(date) AS d1, sum(volume) AS vs, sum(CAST(CAST(close AS VARCHAR) AS DECIMAL(38, 18))) AS cs, count(*) AS n
    FROM q GROUP BY ticker, year
),
f AS (SELECT q.ticker, q.year, min(q.close) AS c0 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d0 GROUP BY q.ticker, q.year),
l AS (SELECT q.ticker, q.year, max(q.close) AS c1 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d1 GROUP BY q.ticker, q.year),
ty AS (
    SELECT b.ticker, b.year, vs, cs, n, c0, c1,
           CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END AS chg
    FROM b JOIN f ON b.ticker = f.ticker AND b.year = f.year JOIN l ON b.ticker = l.ticker AND b.year = l.year
),
g AS (SELECT DISTINCT ticker, coalesce(sector, '') AS sector FROM stock_listings),
t3 AS (
SELECT sector, year,
       CAST(round(avg(vs)) AS BIGINT) AS avg_annual_volume,
       CAST(round(CAST(avg(chg) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_change_pct,
       CAST(round(sum(cs) / sum(n), 2) AS DOUBLE) AS avg_close
FROM ty JOIN g ON ty.ticker = g.ticker
GROUP BY sector, year
)
SELECT sector || ',' || CAST(year AS VARCHAR) || chr(9) || coalesce(CAST(avg_annual_volume AS VARCHAR), '') || ',' || coalesce(CASE WHEN avg_change_pct = 0 THEN '0.00' ELSE printf('%.2f', avg_change_pct) END, '') || ',' || coalesce(CASE WHEN avg_close = 0 THEN '0.00' ELSE printf('%.2f', avg_close) END, '') AS line FROM t3
