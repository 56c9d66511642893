-- The product code and the configured columns, sorted by name.
SELECT code, fat_100g, proteins_100g, sugars_100g
FROM food_products
