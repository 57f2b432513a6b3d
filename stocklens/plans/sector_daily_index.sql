-- The product of each sector's mean daily close ratios.
WITH c AS (
    SELECT ticker, date, close FROM stock_prices
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY recorded_at DESC NULLS LAST, close DESC NULLS LAST) = 1
),
q AS (
    SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) AS ratio
    FROM c WHERE isfinite(close) AND close > 0 AND date BETWEEN DATE '2008-01-01' AND DATE '2018-12-31'
),
g AS (SELECT DISTINCT ticker, coalesce(sector, '') AS sector FROM stock_listings),
d AS (SELECT sector, date, count(*) AS n_tickers, coalesce(avg(ratio), 1) AS mean_ratio FROM q JOIN g USING (ticker) GROUP BY sector, date)
SELECT sector, date, n_tickers, mean_ratio, 100 * product(mean_ratio) OVER (PARTITION BY sector ORDER BY date) AS index_value FROM d
