WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
)
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, max(high) AS max_high, min(low) AS min_low
FROM cur GROUP BY ticker
