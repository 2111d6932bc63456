WITH stats AS (
  SELECT name, count(*) AS n_ticker, count(sector) AS n_sector,
         max(row_order) FILTER (WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL) AS donor
  FROM listings WHERE name IS NOT NULL GROUP BY name
), fix AS (
  SELECT s.name, l.sector, l.industry
  FROM stats s JOIN listings l ON l.row_order = s.donor
  WHERE s.n_sector > 0 AND s.n_sector < s.n_ticker
), repaired AS (
  SELECT l.ticker, l.exchange, l.name,
         coalesce(f.sector, l.sector) AS sector,
         CASE WHEN f.name IS NOT NULL THEN f.industry ELSE l.industry END AS industry,
         l.row_order
  FROM listings l LEFT JOIN fix f ON l.name = f.name
), companies AS (
  SELECT ticker, exchange, replace(name, ',', '') AS name, sector, industry FROM repaired
  WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND name IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL
),
cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), sb AS (
  SELECT c.sector, b.ticker, b.trade_date, b.open, b.close FROM cur b JOIN companies c ON b.ticker = c.ticker
), quotes AS (
  SELECT sector, trade_date, CAST(sum(close) AS DECIMAL(28,5)) AS quote, count(*) AS n_tickers FROM sb GROUP BY sector, trade_date
), ty AS (
  SELECT sector, ticker, CAST(year(trade_date) AS INTEGER) AS year,
         arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l, CAST(NULL AS BIGINT) AS total_volume
  FROM sb GROUP BY sector, ticker, year(trade_date)
), typ AS (
  SELECT sector, ticker, year, CASE WHEN CAST(f * 100000 AS BIGINT) = 0 THEN NULL ELSE CAST(CAST(sign((CAST((l - f) * 100000 AS HUGEINT) * 10000000)) * sign(CAST(f * 100000 AS BIGINT)) * ((2 * abs((CAST((l - f) * 100000 AS HUGEINT) * 10000000)) + abs(CAST(f * 100000 AS BIGINT))) // (2 * abs(CAST(f * 100000 AS BIGINT)))) AS DECIMAL(38,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) END AS change_pct, total_volume FROM ty
), ychange AS (
  SELECT sector, CAST(year(trade_date) AS INTEGER) AS year,
         arg_min(quote, trade_date) AS first_quote, arg_max(quote, trade_date) AS last_quote
  FROM quotes GROUP BY sector, year(trade_date)
)
SELECT sector, trade_date, count(*) FILTER (WHERE close > open) AS n_up, count(*) FILTER (WHERE close = open) AS n_flat,
       count(*) FILTER (WHERE close < open) AS n_down
FROM sb GROUP BY sector, trade_date
