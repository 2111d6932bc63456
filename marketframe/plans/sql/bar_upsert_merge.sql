WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
)
SELECT ticker, open, close, adj_close, low, high, volume, trade_date, received_at FROM cur
