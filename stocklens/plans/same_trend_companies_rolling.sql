-- Shared-trend company groups for each three-year window from 2004-2006 to 2016-2018.
WITH q AS (
    SELECT ticker, close, volume, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '2004-01-01' AND DATE '2018-12-31'
),
b AS (
    SELECT ticker, year, min(date) AS d0, max(date) AS d1, sum(volume) AS vs, sum(close) AS cs, count(*) AS n
    FROM q GROUP BY ticker, year
),
f AS (SELECT q.ticker, q.year, min(q.close) AS c0 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d0 GROUP BY q.ticker, q.year),
l AS (SELECT q.ticker, q.year, max(q.close) AS c1 FROM q JOIN b ON q.ticker = b.ticker AND q.year = b.year AND q.date = b.d1 GROUP BY q.ticker, q.year),
ty AS (
    SELECT b.ticker, b.year, vs, cs, n, c0, c1,
           CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 * 100 END AS chg
    FROM b JOIN f ON b.ticker = f.ticker AND b.year = f.year JOIN l ON b.ticker = l.ticker AND b.year = l.year
),
nm AS (SELECT DISTINCT ticker, coalesce(name, '') AS name FROM stock_listings),
cy AS (
    SELECT name, ty.year, CAST(trunc(avg(chg)) AS BIGINT) AS v
    FROM ty JOIN nm ON ty.ticker = nm.ticker GROUP BY name, ty.year
),
starts AS (SELECT CAST(range AS INTEGER) AS first_year FROM range(2004, 2017)),
w AS (
    SELECT s.first_year, a.name, a.v AS c1, b.v AS c2, c.v AS c3
    FROM starts s
    JOIN cy a ON a.year = s.first_year
    JOIN cy b ON b.name = a.name AND b.year = s.first_year + 1
    JOIN cy c ON c.name = a.name AND c.year = s.first_year + 2
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL AND c.v IS NOT NULL
)
SELECT first_year, list_sort(list(name)) AS companies, count(*) AS n_companies,
       c1 AS change_1, c2 AS change_2, c3 AS change_3
FROM w GROUP BY first_year, c1, c2, c3 HAVING count(*) >= 2
