-- Groups of distinct raw names equal after NFC, blank trimming and collapsing, and lower-casing.
WITH k AS (
    SELECT name, ticker,
           lower(trim(regexp_replace(nfc_normalize(name), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS name_key
    FROM stock_listings WHERE name IS NOT NULL
)
SELECT name_key, list_sort(list(DISTINCT name)) AS names, count(DISTINCT name) AS n_names,
       list_sort(list(DISTINCT ticker)) AS tickers
FROM k GROUP BY name_key HAVING count(DISTINCT name) >= 2
