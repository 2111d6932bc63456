SELECT * FROM listings WHERE name IN (
  SELECT name FROM listings WHERE name IS NOT NULL GROUP BY name HAVING count(sector) > 0 AND count(sector) < count(*)
)
