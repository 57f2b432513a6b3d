-- Price rows recorded five or more days (UTC calendar days) after their trading date.
SELECT ticker, date, close, volume, recorded_at,
       CAST(CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER) AS days_late
FROM stock_prices
WHERE CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - date >= 5
