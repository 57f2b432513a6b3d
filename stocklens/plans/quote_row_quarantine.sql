-- Typed price rows unfit for strict analyses, with the first reason that applies.
SELECT * FROM (
    SELECT ticker, open, close, adj_close, low, high, volume, date, recorded_at,
           CASE WHEN NOT regexp_full_match(ticker, '[A-Za-z0-9]+') THEN 'ticker'
                WHEN open IS NULL OR close IS NULL OR adj_close IS NULL OR low IS NULL OR high IS NULL OR volume IS NULL THEN 'missing'
                WHEN NOT (isfinite(open) AND isfinite(close) AND isfinite(adj_close) AND isfinite(low) AND isfinite(high)) THEN 'not_finite'
           END AS reason
    FROM stock_prices
) WHERE reason IS NOT NULL
