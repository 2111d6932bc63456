WITH usable AS (
  SELECT DISTINCT ticker, trade_date FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL AND volume IS NOT NULL
), days AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no FROM (SELECT DISTINCT trade_date FROM usable)
), spans AS (
  SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM usable GROUP BY ticker
), missing AS (
  SELECT s.ticker, d.trade_date, d.day_no - row_number() OVER (PARTITION BY s.ticker ORDER BY d.trade_date) AS stretch
  FROM spans s JOIN days d ON d.trade_date BETWEEN s.first_date AND s.last_date
  ANTI JOIN usable u ON u.ticker = s.ticker AND u.trade_date = d.trade_date
)
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_days FROM missing GROUP BY ticker, stretch
