SELECT * FROM listings
WHERE ticker IS NOT NULL AND exchange IS NOT NULL AND name IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL AND row_order IS NOT NULL
