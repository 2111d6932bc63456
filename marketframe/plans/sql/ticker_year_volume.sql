WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
)
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS n_days
FROM cur GROUP BY ticker, year(trade_date)
