SELECT * FROM listings WHERE name = (SELECT name FROM listings ORDER BY row_order LIMIT 1)
