-- Tickers with price rows but no listing of exactly the same text.
SELECT ticker, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM stock_prices
WHERE ticker NOT IN (SELECT ticker FROM stock_listings)
GROUP BY ticker
