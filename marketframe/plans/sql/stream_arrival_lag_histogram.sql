SELECT CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - trade_date AS INTEGER) AS lag_days, count(*) AS records
FROM bar_feed WHERE trade_date IS NOT NULL GROUP BY 1
