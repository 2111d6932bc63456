WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
)
SELECT ticker, trade_date, CAST(CASE WHEN close > open THEN 1 WHEN close = open THEN 0 ELSE -1 END AS INTEGER) AS direction FROM cur
