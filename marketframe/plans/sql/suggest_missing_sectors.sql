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
), cur AS (
  SELECT * FROM bar_feed WHERE trade_date IS NOT NULL AND close > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), moves AS (
  SELECT ticker, trade_date, CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS DOUBLE) - 1 AS x FROM cur
), sectors AS (
  SELECT sector, trade_date, avg(x) AS s FROM moves JOIN companies USING (ticker) WHERE x IS NOT NULL GROUP BY ALL
), unlisted AS (
  SELECT DISTINCT ticker FROM cur WHERE ticker NOT IN (SELECT ticker FROM companies)
), compared AS (
  SELECT ticker, sector, count(*) AS n, corr(x, s) AS r
  FROM moves JOIN unlisted USING (ticker) JOIN sectors USING (trade_date) WHERE x IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 60 AND min(x) < max(x) AND min(s) < max(s)
), best AS (
  SELECT * FROM (SELECT *, max(r) OVER (PARTITION BY ticker) AS top FROM compared) WHERE r >= top - 1e-9
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY sector) = 1
)
SELECT ticker, sector AS suggested_sector, r AS correlation, n AS n_days FROM unlisted LEFT JOIN best USING (ticker)
