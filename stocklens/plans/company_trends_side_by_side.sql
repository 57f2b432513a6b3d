-- Each company's mean yearly changes of 2016, 2017 and 2018, cut toward zero, where it has all three.
WITH q AS (
    SELECT ticker, close, date, year(date) AS year FROM stock_prices
    WHERE close IS NOT NULL AND isfinite(close) AND volume IS NOT NULL AND year(date) BETWEEN 2016 AND 2018
),
b AS (SELECT ticker, year, min(date) AS d0, max(date) AS d1 FROM q GROUP BY ALL),
ty AS (
    SELECT q.ticker, q.year, min(close) FILTER (date = d0) AS c0, max(close) FILTER (date = d1) AS c1
    FROM q JOIN b USING (ticker, year) GROUP BY ALL
),
n AS (SELECT DISTINCT ticker, coalesce(name, '') AS name FROM stock_listings),
c AS (
    SELECT name, year, CAST(trunc(avg((c1 - c0) / nullif(c0, 0) * 100)) AS BIGINT) AS change
    FROM ty JOIN n USING (ticker) GROUP BY ALL
)
SELECT name, max(change) FILTER (year = 2016) AS change_2016, max(change) FILTER (year = 2017) AS change_2017,
       max(change) FILTER (year = 2018) AS change_2018
FROM c GROUP BY name HAVING count(change) = 3
