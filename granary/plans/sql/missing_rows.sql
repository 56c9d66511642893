-- Product rows whose salt is NULL or NaN.
SELECT code, salt_100g AS value
FROM food_products
WHERE salt_100g IS NULL OR isnan(salt_100g)
