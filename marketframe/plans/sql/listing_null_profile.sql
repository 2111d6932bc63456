SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  SELECT 'ticker' AS column_name, count(*) - count(ticker) AS null_count FROM listings
  UNION ALL SELECT 'exchange', count(*) - count(exchange) FROM listings
  UNION ALL SELECT 'name', count(*) - count(name) FROM listings
  UNION ALL SELECT 'sector', count(*) - count(sector) FROM listings
  UNION ALL SELECT 'industry', count(*) - count(industry) FROM listings
  UNION ALL SELECT 'row_order', count(*) - count(row_order) FROM listings
)
