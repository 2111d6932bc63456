WITH cur AS (
  SELECT * FROM bar_feed WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), near AS (
  SELECT c.ticker, c.trade_date, c.close,
         (SELECT arg_max(p.close, p.trade_date) FROM cur p WHERE p.ticker = c.ticker AND p.trade_date < c.trade_date AND p.close > 0) AS prev_close,
         (SELECT arg_min(n.close, n.trade_date) FROM cur n WHERE n.ticker = c.ticker AND n.trade_date > c.trade_date AND n.close > 0) AS next_close,
         trade_date IN (min(trade_date) OVER y, max(trade_date) OVER y) AS at_year_edge
  FROM cur c WINDOW y AS (PARTITION BY ticker, year(trade_date))
)
SELECT ticker, trade_date, CASE WHEN close > prev_close THEN 'high' ELSE 'low' END AS kind, prev_close, close, next_close, at_year_edge
FROM near WHERE close > 2 * greatest(prev_close, next_close) AND prev_close > 0 AND next_close > 0
   OR 2 * close < least(prev_close, next_close) AND prev_close > 0 AND next_close > 0
