-- Per numeric column: distinct values, NULL counting as one, over all rows.
SELECT "column", "distinct", rows, "distinct"::DOUBLE / rows AS unique_ratio
FROM (
  SELECT 'energy_kcal_100g' AS "column", count(DISTINCT energy_kcal_100g) + max(CASE WHEN energy_kcal_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'energy_100g' AS "column", count(DISTINCT energy_100g) + max(CASE WHEN energy_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'fat_100g' AS "column", count(DISTINCT fat_100g) + max(CASE WHEN fat_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'saturated_fat_100g' AS "column", count(DISTINCT saturated_fat_100g) + max(CASE WHEN saturated_fat_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'carbohydrates_100g' AS "column", count(DISTINCT carbohydrates_100g) + max(CASE WHEN carbohydrates_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'sugars_100g' AS "column", count(DISTINCT sugars_100g) + max(CASE WHEN sugars_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'proteins_100g' AS "column", count(DISTINCT proteins_100g) + max(CASE WHEN proteins_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'salt_100g' AS "column", count(DISTINCT salt_100g) + max(CASE WHEN salt_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'sodium_100g' AS "column", count(DISTINCT sodium_100g) + max(CASE WHEN sodium_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'fiber_100g' AS "column", count(DISTINCT fiber_100g) + max(CASE WHEN fiber_100g IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'additives_n' AS "column", count(DISTINCT additives_n) + max(CASE WHEN additives_n IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'nutriscore_score' AS "column", count(DISTINCT nutriscore_score) + max(CASE WHEN nutriscore_score IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'nova_group' AS "column", count(DISTINCT nova_group) + max(CASE WHEN nova_group IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
  UNION ALL SELECT 'serving_quantity' AS "column", count(DISTINCT serving_quantity) + max(CASE WHEN serving_quantity IS NULL THEN 1 ELSE 0 END) AS "distinct", count(*) AS rows FROM food_products
)
