-- Volatility, beta against the mean of all tickers, and worst month, from monthly returns of 2008-2018.
WITH q AS (
    SELECT ticker, date, close, CAST(date_trunc('month', date) AS DATE) AS month FROM stock_prices
    WHERE close > 0 AND isfinite(close) AND volume IS NOT NULL AND year(date) BETWEEN 2008 AND 2018
),
b AS (SELECT ticker, month, max(date) AS last_date FROM q GROUP BY ALL),
c AS (SELECT ticker, q.month, max(close) AS close FROM q JOIN b USING (ticker, month) WHERE date = last_date GROUP BY ALL),
r AS (
    SELECT a.ticker, a.month, a.close / b.close - 1 AS change
    FROM c a JOIN c b ON a.ticker = b.ticker AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
),
m AS (SELECT month, avg(change) AS market FROM r GROUP BY month)
SELECT ticker, count(*) AS n_months, stddev_samp(change) * sqrt(12) AS volatility,
       CASE WHEN min(market) < max(market) THEN covar_samp(change, market) / var_samp(market) END AS beta,
       min(change) AS worst_return, arg_min(month, (change, month)) AS worst_month
FROM r JOIN m USING (month) GROUP BY ticker HAVING count(*) >= 24
