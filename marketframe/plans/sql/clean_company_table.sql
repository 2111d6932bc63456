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
