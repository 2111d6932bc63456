SELECT name, count(DISTINCT sector) AS n_sectors, list_sort(list(DISTINCT sector)) AS sectors
FROM listings WHERE name IS NOT NULL AND sector IS NOT NULL GROUP BY name HAVING count(DISTINCT sector) >= 2
