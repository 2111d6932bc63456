SELECT name, count(ticker) AS n_ticker, count(exchange) AS n_exchange, count(sector) AS n_sector, count(industry) AS n_industry
FROM listings WHERE name IS NOT NULL GROUP BY name
