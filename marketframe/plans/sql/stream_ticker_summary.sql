WITH cur AS (
  SELECT * FROM bar_feed
  WHERE trade_date IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), d AS (
  SELECT ticker, trade_date, CAST(CASE WHEN close > open THEN 1 WHEN close = open THEN 0 ELSE -1 END AS INTEGER) AS direction FROM cur
), g AS (
  SELECT ticker, direction, trade_date,
         trade_date - CAST(row_number() OVER (PARTITION BY ticker, direction ORDER BY trade_date) AS INTEGER) AS grp
  FROM d
), runs AS (
  SELECT ticker, direction, min(trade_date) AS start_date, max(trade_date) AS end_date, CAST(count(*) AS INTEGER) AS days
  FROM g GROUP BY ticker, direction, grp
), best AS (
  SELECT ticker, max(days) FILTER (WHERE direction = 1) AS streak_days FROM runs GROUP BY ticker
), best_year AS (
  SELECT r.ticker, max(year(r.end_date)) AS streak_year
  FROM runs r JOIN best b ON r.ticker = b.ticker AND r.direction = 1 AND r.days = b.streak_days
  GROUP BY r.ticker
), streak AS (
  SELECT b.ticker, CAST(coalesce(b.streak_days, 0) AS INTEGER) AS streak_days, CAST(y.streak_year AS INTEGER) AS streak_year
  FROM best b LEFT JOIN best_year y ON b.ticker = y.ticker
), ends AS (
  SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
         arg_min(close, trade_date) AS f, arg_max(close, trade_date) AS l, max(high) AS max_high, min(low) AS min_low
  FROM cur GROUP BY ticker
)
SELECT e.ticker, e.first_date, e.last_date, CASE WHEN CAST(e.f * 100000 AS BIGINT) = 0 THEN NULL ELSE CAST(CAST(sign((CAST((e.l - e.f) * 100000 AS HUGEINT) * 10000000)) * sign(CAST(e.f * 100000 AS BIGINT)) * ((2 * abs((CAST((e.l - e.f) * 100000 AS HUGEINT) * 10000000)) + abs(CAST(e.f * 100000 AS BIGINT))) // (2 * abs(CAST(e.f * 100000 AS BIGINT)))) AS DECIMAL(38,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) END AS change_pct, e.max_high, e.min_low, s.streak_days, s.streak_year
FROM ends e JOIN streak s ON e.ticker = s.ticker
