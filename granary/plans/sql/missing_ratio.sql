-- Per numeric column: rows NULL or NaN over all rows.
SELECT "column", missing, rows, missing::DOUBLE / rows AS missing_ratio
FROM (
  SELECT 'energy_kcal_100g' AS "column", count(*) FILTER (WHERE (energy_kcal_100g IS NULL OR isnan(energy_kcal_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'energy_100g' AS "column", count(*) FILTER (WHERE (energy_100g IS NULL OR isnan(energy_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'fat_100g' AS "column", count(*) FILTER (WHERE (fat_100g IS NULL OR isnan(fat_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'saturated_fat_100g' AS "column", count(*) FILTER (WHERE (saturated_fat_100g IS NULL OR isnan(saturated_fat_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'carbohydrates_100g' AS "column", count(*) FILTER (WHERE (carbohydrates_100g IS NULL OR isnan(carbohydrates_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'sugars_100g' AS "column", count(*) FILTER (WHERE (sugars_100g IS NULL OR isnan(sugars_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'proteins_100g' AS "column", count(*) FILTER (WHERE (proteins_100g IS NULL OR isnan(proteins_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'salt_100g' AS "column", count(*) FILTER (WHERE (salt_100g IS NULL OR isnan(salt_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'sodium_100g' AS "column", count(*) FILTER (WHERE (sodium_100g IS NULL OR isnan(sodium_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'fiber_100g' AS "column", count(*) FILTER (WHERE (fiber_100g IS NULL OR isnan(fiber_100g))) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'additives_n' AS "column", count(*) FILTER (WHERE (additives_n IS NULL OR false)) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'nutriscore_score' AS "column", count(*) FILTER (WHERE (nutriscore_score IS NULL OR false)) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'nova_group' AS "column", count(*) FILTER (WHERE (nova_group IS NULL OR false)) AS missing, count(*) AS rows FROM food_products
  UNION ALL SELECT 'serving_quantity' AS "column", count(*) FILTER (WHERE (serving_quantity IS NULL OR isnan(serving_quantity))) AS missing, count(*) AS rows FROM food_products
)
