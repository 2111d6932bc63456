SELECT name, count(*) AS n_ticker, count(sector) AS n_sector
FROM listings WHERE name IS NOT NULL GROUP BY name
HAVING count(sector) > 0 AND count(sector) < count(*)
