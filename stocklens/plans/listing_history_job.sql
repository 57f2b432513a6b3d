-- Runs of successive exports that hold the same listing, with the last spelling of its name.
WITH e AS (
    SELECT snapshot_date, row_number() OVER d AS n, lead(snapshot_date) OVER d AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM listing_snapshots) WINDOW d AS (ORDER BY snapshot_date)
),
s AS (
    SELECT ticker, coalesce(exchange, '') AS exchange, coalesce(sector, '') AS sector, coalesce(industry, '') AS industry,
           coalesce(name, '') AS name, lower(trim(regexp_replace(nfc_normalize(coalesce(name, '')), '\s+', ' ', 'g'))) AS name_key, snapshot_date
    FROM listing_snapshots
),
g AS (SELECT * EXCLUDE (name), max(name) AS name FROM s GROUP BY ALL),
r AS (
    SELECT g.*, next_date, n - row_number() OVER (PARTITION BY ticker, exchange, name_key, sector, industry ORDER BY n) AS run
    FROM g JOIN e USING (snapshot_date)
)
SELECT ticker, exchange, arg_max(name, snapshot_date) AS name, sector, industry, min(snapshot_date) AS valid_from,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS valid_to, count(*) AS n_exports
FROM r GROUP BY ticker, exchange, name_key, sector, industry, run
