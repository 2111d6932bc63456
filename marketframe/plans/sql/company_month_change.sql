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
  WHERE trade_date IS NOT NULL AND close IS NOT NULL AND trade_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), tm AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
         arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l
  FROM cur GROUP BY ticker, year(trade_date), month(trade_date)
), tc AS (
  SELECT ticker, year, month, CASE WHEN CAST(f * 100000 AS BIGINT) = 0 THEN NULL ELSE CAST(CAST(sign((CAST((l - f) * 100000 AS HUGEINT) * 10000000)) * sign(CAST(f * 100000 AS BIGINT)) * ((2 * abs((CAST((l - f) * 100000 AS HUGEINT) * 10000000)) + abs(CAST(f * 100000 AS BIGINT))) // (2 * abs(CAST(f * 100000 AS BIGINT)))) AS DECIMAL(38,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) END AS change_pct FROM tm
), cu AS (
  SELECT c.name, t.year, t.month, sum(CAST(t.change_pct * 100000 AS BIGINT)) AS s, count(*) AS n
  FROM tc t JOIN companies c ON t.ticker = c.ticker WHERE t.change_pct IS NOT NULL GROUP BY c.name, t.year, t.month
), cm AS (
  SELECT name, year, month, CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) AS change_pct, n AS n_tickers
  FROM cu
), cnt AS (
  SELECT name, year, count(*) AS n_months FROM cm GROUP BY name, year
), gaps AS (
  SELECT a.name AS name_a, b.name AS name_b, a.year, a.month, CAST(abs(a.change_pct - b.change_pct) AS DECIMAL(28,5)) AS gap, CAST(ca.n_months AS INTEGER) AS n_months
  FROM cm a JOIN cm b ON a.year = b.year AND a.month = b.month AND a.name <> b.name
  JOIN cnt ca ON ca.name = a.name AND ca.year = a.year
  JOIN cnt cb ON cb.name = b.name AND cb.year = b.year
  WHERE ca.n_months = cb.n_months AND ca.n_months >= 6 AND abs(a.change_pct - b.change_pct) <= 1
), pairs AS (
  SELECT year, name_a, name_b, n_months FROM gaps GROUP BY year, name_a, name_b, n_months HAVING count(*) = n_months
)
SELECT name, month, change_pct, n_tickers FROM cm
