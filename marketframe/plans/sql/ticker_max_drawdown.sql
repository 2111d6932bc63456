WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), p AS (
  SELECT ticker, trade_date, close,
         max(close) OVER w AS peak,
         arg_max(trade_date, (close, trade_date)) OVER w AS peak_date
  FROM cur
  WINDOW w AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dd AS (
  SELECT ticker, trade_date, peak_date, CASE WHEN CAST(peak * 100000 AS BIGINT) = 0 THEN NULL ELSE CAST(CAST(sign((CAST((close - peak) * 100000 AS HUGEINT) * 10000000)) * sign(CAST(peak * 100000 AS BIGINT)) * ((2 * abs((CAST((close - peak) * 100000 AS HUGEINT) * 10000000)) + abs(CAST(peak * 100000 AS BIGINT))) // (2 * abs(CAST(peak * 100000 AS BIGINT)))) AS DECIMAL(38,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) END AS drawdown_pct FROM p
)
SELECT ticker, arg_min(drawdown_pct, (drawdown_pct, trade_date)) AS drawdown_pct,
       arg_min(peak_date, (drawdown_pct, trade_date)) AS peak_date,
       arg_min(trade_date, (drawdown_pct, trade_date)) AS trough_date
FROM dd WHERE drawdown_pct IS NOT NULL GROUP BY ticker
