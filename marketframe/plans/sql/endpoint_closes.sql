WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
)
SELECT ticker, min(trade_date) AS first_date, arg_min(close, trade_date) AS first_close,
       max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close
FROM cur GROUP BY ticker
