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
  SELECT * FROM bar_feed WHERE trade_date IS NOT NULL AND close > 0 AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), numbered AS (
  SELECT c.ticker, sector, trade_date, row_number() OVER t AS i,
         (CAST(close AS DOUBLE) / CAST(lag(close) OVER t AS DOUBLE) - 1) * 100 AS change,
         row_number() OVER t > 20 AND avg(volume) OVER p > 0 AND volume >= 3 * avg(volume) OVER p AS heavy
  FROM cur c JOIN companies USING (ticker)
  WINDOW t AS (PARTITION BY c.ticker ORDER BY trade_date), p AS (PARTITION BY c.ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), excess AS (
  SELECT ticker, sector, i, change - (sum(change) OVER s - change) / nullif(count(change) OVER s - 1, 0) AS x
  FROM numbered WHERE change IS NOT NULL WINDOW s AS (PARTITION BY sector, trade_date)
)
SELECT e.sector, CAST(e.i - n.i AS INTEGER) AS day_offset, count(*) AS n_events, CAST(round(avg(x), 5) AS DECIMAL(28,5)) AS mean_excess_pct
FROM numbered n JOIN excess e ON e.ticker = n.ticker AND e.i BETWEEN n.i - 5 AND n.i + 5
WHERE n.heavy AND x IS NOT NULL GROUP BY ALL
