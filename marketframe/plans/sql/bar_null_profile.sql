SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
SELECT 'ticker' AS column_name, count(*) - count(ticker) AS null_count FROM bar_feed
  UNION ALL SELECT 'open' AS column_name, count(*) - count(open) AS null_count FROM bar_feed
  UNION ALL SELECT 'close' AS column_name, count(*) - count(close) AS null_count FROM bar_feed
  UNION ALL SELECT 'adj_close' AS column_name, count(*) - count(adj_close) AS null_count FROM bar_feed
  UNION ALL SELECT 'low' AS column_name, count(*) - count(low) AS null_count FROM bar_feed
  UNION ALL SELECT 'high' AS column_name, count(*) - count(high) AS null_count FROM bar_feed
  UNION ALL SELECT 'volume' AS column_name, count(*) - count(volume) AS null_count FROM bar_feed
  UNION ALL SELECT 'trade_date' AS column_name, count(*) - count(trade_date) AS null_count FROM bar_feed
  UNION ALL SELECT 'received_at' AS column_name, count(*) - count(received_at) AS null_count FROM bar_feed
)
