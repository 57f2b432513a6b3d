-- Companies sharing whole-percent changes (cut toward zero) in 2016, 2017 and 2018.
WITH q AS (
    SELECT ticker, close, volume, date, CAST(year(date) AS INTEGER) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL
      AND date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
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
    SELECT name, t.year, avg(t.chg) AS m
    FROM (SELECT ty.ticker, ty.year, ty.chg FROM ty) t JOIN nm ON t.ticker = nm.ticker
    GROUP BY name, t.year
),
w AS (
    SELECT name,
           CAST(trunc(max(CASE WHEN year = 2016 THEN m END)) AS BIGINT) AS c16,
           CAST(trunc(max(CASE WHEN year = 2017 THEN m END)) AS BIGINT) AS c17,
           CAST(trunc(max(CASE WHEN year = 2018 THEN m END)) AS BIGINT) AS c18
    FROM cy GROUP BY name
)
SELECT list_sort(list(name)) AS companies, count(*) AS n_companies,
       c16 AS change_2016, c17 AS change_2017, c18 AS change_2018
FROM w WHERE c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL
GROUP BY c16, c17, c18 HAVING count(*) >= 2
