WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), e AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
         arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l
  FROM cur GROUP BY ticker, year(trade_date), month(trade_date)
)
SELECT ticker, year, month, CASE WHEN CAST(f * 100000 AS BIGINT) = 0 THEN NULL ELSE CAST(CAST(sign((CAST((l - f) * 100000 AS HUGEINT) * 10000000)) * sign(CAST(f * 100000 AS BIGINT)) * ((2 * abs((CAST((l - f) * 100000 AS HUGEINT) * 10000000)) + abs(CAST(f * 100000 AS BIGINT))) // (2 * abs(CAST(f * 100000 AS BIGINT)))) AS DECIMAL(38,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) END AS change_pct FROM e
