-- Tickers listed under two or more distinct company names (NULL read as '').
SELECT ticker, list_sort(list(DISTINCT coalesce(name, ''))) AS names, count(DISTINCT coalesce(name, '')) AS n_names
FROM stock_listings
GROUP BY ticker
HAVING count(DISTINCT coalesce(name, '')) >= 2
