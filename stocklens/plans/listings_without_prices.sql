-- Listed tickers that never appear in the price feed, with their distinct names.
SELECT ticker, count(*) AS n_listings, list_sort(list(DISTINCT coalesce(name, ''))) AS names
FROM stock_listings
WHERE ticker NOT IN (SELECT ticker FROM stock_prices)
GROUP BY ticker
