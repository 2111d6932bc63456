WITH companies AS (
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
)
SELECT * FROM companies
), cur AS (
  SELECT * FROM bar_feed WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), changes AS (
  SELECT ticker, trade_date, CAST(close AS DOUBLE) / nullif(CAST(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS DOUBLE), 0) - 1 AS x
  FROM cur
), listed AS (
  SELECT x.ticker, x.trade_date, x.x, c.sector FROM changes x JOIN companies c ON c.ticker = x.ticker WHERE x.x IS NOT NULL
), sectors AS (
  SELECT sector, trade_date, avg(x) AS s FROM listed GROUP BY ALL
)
SELECT l.ticker, CAST(year(trade_date) AS INTEGER) AS year, l.sector, count(*) AS n_days,
       CASE WHEN min(s) < max(s) THEN covar_pop(x, s) / var_pop(s) END AS beta,
       CASE WHEN min(s) < max(s) AND min(x) < max(x) THEN corr(x, s) END AS correlation
FROM listed l JOIN sectors USING (sector, trade_date) GROUP BY ALL HAVING count(*) >= 20
