WITH marked AS (
  SELECT *, row(open, close, adj_close, low, high, volume) AS v,
         row_number() OVER w AS n, lag(row(open, close, adj_close, low, high, volume)) OVER w AS before
  FROM bar_feed WHERE trade_date IS NOT NULL
  WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY received_at)
), versions AS (
  SELECT * FROM marked WHERE n = 1 OR v IS DISTINCT FROM before
)
SELECT ticker, trade_date, CAST(row_number() OVER w AS INTEGER) AS version_no, open, close, adj_close, low, high, volume,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY received_at)
