SELECT ticker, count(*) AS n_records, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM bar_feed WHERE ticker NOT IN (SELECT ticker FROM listings WHERE ticker IS NOT NULL) GROUP BY ticker
