SELECT ticker, trade_date, count(*) AS n_records,
       count(DISTINCT (open, close, adj_close, low, high, volume)) AS n_versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM bar_feed WHERE trade_date IS NOT NULL GROUP BY ticker, trade_date HAVING count(*) >= 2
