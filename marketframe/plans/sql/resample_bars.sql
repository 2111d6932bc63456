WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
)
SELECT ticker, CAST(date_trunc('week', trade_date) AS DATE) AS period_start, arg_min(open, trade_date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_days
FROM cur GROUP BY ALL
