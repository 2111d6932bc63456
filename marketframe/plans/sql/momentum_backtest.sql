WITH cur AS (
  SELECT * FROM bar_feed WHERE trade_date IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC) = 1
), closes AS (
  SELECT ticker, date_trunc('month', trade_date) AS m, CAST(arg_max(close, trade_date) * 100000 AS HUGEINT) AS c FROM cur GROUP BY ALL
), ends AS (
  SELECT a.ticker, a.m, p.c AS f, a.c AS l, n.c AS x
  FROM closes a JOIN closes p ON p.ticker = a.ticker AND p.m = a.m - INTERVAL 12 MONTH
  JOIN closes n ON n.ticker = a.ticker AND n.m = a.m + INTERVAL 1 MONTH
  WHERE p.c > 0 AND a.c > 0
), changes AS ( -- in units of the fifth decimal, rounded half up
  SELECT ticker, m, sign(l - f) * ((2 * abs(l - f) * 10000000 + f) // (2 * f)) AS past,
         sign(x - l) * ((2 * abs(x - l) * 10000000 + l) // (2 * l)) AS next
  FROM ends
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY m ORDER BY past DESC, ticker) AS r, count(*) OVER (PARTITION BY m) AS n FROM changes
), groups AS (
  SELECT m, CAST(1 + (5 * (r - 1)) // n AS INTEGER) AS group_no, count(*) AS n_tickers,
         CAST(sum(past) AS HUGEINT) AS past, CAST(sum(next) AS HUGEINT) AS next
  FROM ranked GROUP BY ALL
)
SELECT CAST(m AS DATE) AS month_start, group_no, n_tickers,
       CAST(CAST(sign(past) * ((2 * abs(past) + n_tickers) // (2 * n_tickers)) AS DECIMAL(30,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) AS mean_past_pct,
       CAST(CAST(sign(next) * ((2 * abs(next) + n_tickers) // (2 * n_tickers)) AS DECIMAL(30,0)) * 0.00001::DECIMAL(6,5) AS DECIMAL(28,5)) AS mean_next_pct
FROM groups
