WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), d AS (
  SELECT ticker, trade_date, CAST(CASE WHEN close > open THEN 1 WHEN close = open THEN 0 ELSE -1 END AS INTEGER) AS direction FROM cur
), g AS (
  SELECT ticker, direction, trade_date,
         trade_date - CAST(row_number() OVER (PARTITION BY ticker, direction ORDER BY trade_date) AS INTEGER) AS grp
  FROM d
), runs AS (
  SELECT ticker, direction, min(trade_date) AS start_date, max(trade_date) AS end_date, CAST(count(*) AS INTEGER) AS days
  FROM g GROUP BY ticker, direction, grp
)
SELECT ticker, direction, start_date, end_date, days FROM runs
