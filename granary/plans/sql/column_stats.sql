-- Per column: type, distinct non-NULL values, non-NULL rows.
SELECT "column", type, "distinct", non_null
FROM (
  SELECT 0 AS pos, 'code' AS "column", 'string' AS type, count(DISTINCT code) AS "distinct", count(code) AS non_null FROM food_products
  UNION ALL SELECT 1 AS pos, 'product_name' AS "column", 'string' AS type, count(DISTINCT product_name) AS "distinct", count(product_name) AS non_null FROM food_products
  UNION ALL SELECT 2 AS pos, 'brands' AS "column", 'string' AS type, count(DISTINCT brands) AS "distinct", count(brands) AS non_null FROM food_products
  UNION ALL SELECT 3 AS pos, 'creator' AS "column", 'string' AS type, count(DISTINCT creator) AS "distinct", count(creator) AS non_null FROM food_products
  UNION ALL SELECT 4 AS pos, 'countries_tags' AS "column", 'string' AS type, count(DISTINCT countries_tags) AS "distinct", count(countries_tags) AS non_null FROM food_products
  UNION ALL SELECT 5 AS pos, 'created_t' AS "column", 'timestamp' AS type, count(DISTINCT created_t) AS "distinct", count(created_t) AS non_null FROM food_products
  UNION ALL SELECT 6 AS pos, 'last_modified_t' AS "column", 'timestamp' AS type, count(DISTINCT last_modified_t) AS "distinct", count(last_modified_t) AS non_null FROM food_products
  UNION ALL SELECT 7 AS pos, 'energy_kcal_100g' AS "column", 'float' AS type, count(DISTINCT energy_kcal_100g) AS "distinct", count(energy_kcal_100g) AS non_null FROM food_products
  UNION ALL SELECT 8 AS pos, 'energy_100g' AS "column", 'float' AS type, count(DISTINCT energy_100g) AS "distinct", count(energy_100g) AS non_null FROM food_products
  UNION ALL SELECT 9 AS pos, 'fat_100g' AS "column", 'float' AS type, count(DISTINCT fat_100g) AS "distinct", count(fat_100g) AS non_null FROM food_products
  UNION ALL SELECT 10 AS pos, 'saturated_fat_100g' AS "column", 'float' AS type, count(DISTINCT saturated_fat_100g) AS "distinct", count(saturated_fat_100g) AS non_null FROM food_products
  UNION ALL SELECT 11 AS pos, 'carbohydrates_100g' AS "column", 'float' AS type, count(DISTINCT carbohydrates_100g) AS "distinct", count(carbohydrates_100g) AS non_null FROM food_products
  UNION ALL SELECT 12 AS pos, 'sugars_100g' AS "column", 'float' AS type, count(DISTINCT sugars_100g) AS "distinct", count(sugars_100g) AS non_null FROM food_products
  UNION ALL SELECT 13 AS pos, 'proteins_100g' AS "column", 'float' AS type, count(DISTINCT proteins_100g) AS "distinct", count(proteins_100g) AS non_null FROM food_products
  UNION ALL SELECT 14 AS pos, 'salt_100g' AS "column", 'float' AS type, count(DISTINCT salt_100g) AS "distinct", count(salt_100g) AS non_null FROM food_products
  UNION ALL SELECT 15 AS pos, 'sodium_100g' AS "column", 'float' AS type, count(DISTINCT sodium_100g) AS "distinct", count(sodium_100g) AS non_null FROM food_products
  UNION ALL SELECT 16 AS pos, 'fiber_100g' AS "column", 'float' AS type, count(DISTINCT fiber_100g) AS "distinct", count(fiber_100g) AS non_null FROM food_products
  UNION ALL SELECT 17 AS pos, 'additives_n' AS "column", 'int' AS type, count(DISTINCT additives_n) AS "distinct", count(additives_n) AS non_null FROM food_products
  UNION ALL SELECT 18 AS pos, 'nutriscore_score' AS "column", 'int' AS type, count(DISTINCT nutriscore_score) AS "distinct", count(nutriscore_score) AS non_null FROM food_products
  UNION ALL SELECT 19 AS pos, 'nova_group' AS "column", 'int' AS type, count(DISTINCT nova_group) AS "distinct", count(nova_group) AS non_null FROM food_products
  UNION ALL SELECT 20 AS pos, 'serving_quantity' AS "column", 'double' AS type, count(DISTINCT serving_quantity) AS "distinct", count(serving_quantity) AS non_null FROM food_products
  UNION ALL SELECT 21 AS pos, 'ingredients_text' AS "column", 'string' AS type, count(DISTINCT ingredients_text) AS "distinct", count(ingredients_text) AS non_null FROM food_products
)
ORDER BY pos
