-- The five highest correlations of monthly returns within a sector, over all pairs.
WITH q AS (
    SELECT ticker, year(date) * 12 + month(date) AS m, date, close FROM stock_prices
    WHERE isfinite(close) AND close > 0 AND volume IS NOT NULL AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
c AS (SELECT ticker, m, close FROM q QUALIFY row_number() OVER (PARTITION BY ticker, m ORDER BY date DESC, close DESC) = 1),
r AS (SELECT c.ticker, c.m, c.close / b.close - 1 AS r FROM c JOIN c AS b ON b.ticker = c.ticker AND b.m = c.m - 1),
g AS (SELECT DISTINCT ticker, coalesce(sector, '') AS sector FROM stock_listings),
p AS (
    SELECT g.sector, g.ticker, h.ticker AS peer, round(corr(a.r, b.r), 6) AS correlation, count(*) AS n_months
    FROM g JOIN g AS h ON h.sector = g.sector AND h.ticker <> g.ticker
    JOIN r AS a ON a.ticker = g.ticker JOIN r AS b ON b.ticker = h.ticker AND b.m = a.m
    GROUP BY g.sector, g.ticker, h.ticker
    HAVING count(*) >= 24 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT sector, ticker, CAST(row_number() OVER (PARTITION BY sector, ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, correlation, n_months
FROM p QUALIFY rank <= 5
