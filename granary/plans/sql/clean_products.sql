-- The data mart: usable numeric columns (missing below 0.3, unique at least 0.001)
-- as doubles, NaN and NULL filled with the mean; rejected columns NULL.
WITH profile AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE (energy_kcal_100g IS NULL OR isnan(energy_kcal_100g))) AS miss_energy_kcal_100g, count(DISTINCT energy_kcal_100g) + max(CASE WHEN energy_kcal_100g IS NULL THEN 1 ELSE 0 END) AS dist_energy_kcal_100g, avg(energy_kcal_100g) FILTER (WHERE NOT isnan(energy_kcal_100g)) AS mean_energy_kcal_100g,
         count(*) FILTER (WHERE (energy_100g IS NULL OR isnan(energy_100g))) AS miss_energy_100g, count(DISTINCT energy_100g) + max(CASE WHEN energy_100g IS NULL THEN 1 ELSE 0 END) AS dist_energy_100g, avg(energy_100g) FILTER (WHERE NOT isnan(energy_100g)) AS mean_energy_100g,
         count(*) FILTER (WHERE (fat_100g IS NULL OR isnan(fat_100g))) AS miss_fat_100g, count(DISTINCT fat_100g) + max(CASE WHEN fat_100g IS NULL THEN 1 ELSE 0 END) AS dist_fat_100g, avg(fat_100g) FILTER (WHERE NOT isnan(fat_100g)) AS mean_fat_100g,
         count(*) FILTER (WHERE (saturated_fat_100g IS NULL OR isnan(saturated_fat_100g))) AS miss_saturated_fat_100g, count(DISTINCT saturated_fat_100g) + max(CASE WHEN saturated_fat_100g IS NULL THEN 1 ELSE 0 END) AS dist_saturated_fat_100g, avg(saturated_fat_100g) FILTER (WHERE NOT isnan(saturated_fat_100g)) AS mean_saturated_fat_100g,
         count(*) FILTER (WHERE (carbohydrates_100g IS NULL OR isnan(carbohydrates_100g))) AS miss_carbohydrates_100g, count(DISTINCT carbohydrates_100g) + max(CASE WHEN carbohydrates_100g IS NULL THEN 1 ELSE 0 END) AS dist_carbohydrates_100g, avg(carbohydrates_100g) FILTER (WHERE NOT isnan(carbohydrates_100g)) AS mean_carbohydrates_100g,
         count(*) FILTER (WHERE (sugars_100g IS NULL OR isnan(sugars_100g))) AS miss_sugars_100g, count(DISTINCT sugars_100g) + max(CASE WHEN sugars_100g IS NULL THEN 1 ELSE 0 END) AS dist_sugars_100g, avg(sugars_100g) FILTER (WHERE NOT isnan(sugars_100g)) AS mean_sugars_100g,
         count(*) FILTER (WHERE (proteins_100g IS NULL OR isnan(proteins_100g))) AS miss_proteins_100g, count(DISTINCT proteins_100g) + max(CASE WHEN proteins_100g IS NULL THEN 1 ELSE 0 END) AS dist_proteins_100g, avg(proteins_100g) FILTER (WHERE NOT isnan(proteins_100g)) AS mean_proteins_100g,
         count(*) FILTER (WHERE (salt_100g IS NULL OR isnan(salt_100g))) AS miss_salt_100g, count(DISTINCT salt_100g) + max(CASE WHEN salt_100g IS NULL THEN 1 ELSE 0 END) AS dist_salt_100g, avg(salt_100g) FILTER (WHERE NOT isnan(salt_100g)) AS mean_salt_100g,
         count(*) FILTER (WHERE (sodium_100g IS NULL OR isnan(sodium_100g))) AS miss_sodium_100g, count(DISTINCT sodium_100g) + max(CASE WHEN sodium_100g IS NULL THEN 1 ELSE 0 END) AS dist_sodium_100g, avg(sodium_100g) FILTER (WHERE NOT isnan(sodium_100g)) AS mean_sodium_100g,
         count(*) FILTER (WHERE (fiber_100g IS NULL OR isnan(fiber_100g))) AS miss_fiber_100g, count(DISTINCT fiber_100g) + max(CASE WHEN fiber_100g IS NULL THEN 1 ELSE 0 END) AS dist_fiber_100g, avg(fiber_100g) FILTER (WHERE NOT isnan(fiber_100g)) AS mean_fiber_100g,
         count(*) FILTER (WHERE (additives_n IS NULL OR false)) AS miss_additives_n, count(DISTINCT additives_n) + max(CASE WHEN additives_n IS NULL THEN 1 ELSE 0 END) AS dist_additives_n, avg(additives_n) AS mean_additives_n,
         count(*) FILTER (WHERE (nutriscore_score IS NULL OR false)) AS miss_nutriscore_score, count(DISTINCT nutriscore_score) + max(CASE WHEN nutriscore_score IS NULL THEN 1 ELSE 0 END) AS dist_nutriscore_score, avg(nutriscore_score) AS mean_nutriscore_score,
         count(*) FILTER (WHERE (nova_group IS NULL OR false)) AS miss_nova_group, count(DISTINCT nova_group) + max(CASE WHEN nova_group IS NULL THEN 1 ELSE 0 END) AS dist_nova_group, avg(nova_group) AS mean_nova_group,
         count(*) FILTER (WHERE (serving_quantity IS NULL OR isnan(serving_quantity))) AS miss_serving_quantity, count(DISTINCT serving_quantity) + max(CASE WHEN serving_quantity IS NULL THEN 1 ELSE 0 END) AS dist_serving_quantity, avg(serving_quantity) FILTER (WHERE NOT isnan(serving_quantity)) AS mean_serving_quantity
  FROM food_products
)
SELECT code,
       CASE WHEN miss_energy_kcal_100g::DOUBLE / n < 0.3 AND dist_energy_kcal_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(energy_kcal_100g) THEN NULL ELSE energy_kcal_100g::DOUBLE END, mean_energy_kcal_100g) END AS energy_kcal_100g,
       CASE WHEN miss_energy_100g::DOUBLE / n < 0.3 AND dist_energy_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(energy_100g) THEN NULL ELSE energy_100g::DOUBLE END, mean_energy_100g) END AS energy_100g,
       CASE WHEN miss_fat_100g::DOUBLE / n < 0.3 AND dist_fat_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(fat_100g) THEN NULL ELSE fat_100g::DOUBLE END, mean_fat_100g) END AS fat_100g,
       CASE WHEN miss_saturated_fat_100g::DOUBLE / n < 0.3 AND dist_saturated_fat_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(saturated_fat_100g) THEN NULL ELSE saturated_fat_100g::DOUBLE END, mean_saturated_fat_100g) END AS saturated_fat_100g,
       CASE WHEN miss_carbohydrates_100g::DOUBLE / n < 0.3 AND dist_carbohydrates_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(carbohydrates_100g) THEN NULL ELSE carbohydrates_100g::DOUBLE END, mean_carbohydrates_100g) END AS carbohydrates_100g,
       CASE WHEN miss_sugars_100g::DOUBLE / n < 0.3 AND dist_sugars_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(sugars_100g) THEN NULL ELSE sugars_100g::DOUBLE END, mean_sugars_100g) END AS sugars_100g,
       CASE WHEN miss_proteins_100g::DOUBLE / n < 0.3 AND dist_proteins_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(proteins_100g) THEN NULL ELSE proteins_100g::DOUBLE END, mean_proteins_100g) END AS proteins_100g,
       CASE WHEN miss_salt_100g::DOUBLE / n < 0.3 AND dist_salt_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(salt_100g) THEN NULL ELSE salt_100g::DOUBLE END, mean_salt_100g) END AS salt_100g,
       CASE WHEN miss_sodium_100g::DOUBLE / n < 0.3 AND dist_sodium_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(sodium_100g) THEN NULL ELSE sodium_100g::DOUBLE END, mean_sodium_100g) END AS sodium_100g,
       CASE WHEN miss_fiber_100g::DOUBLE / n < 0.3 AND dist_fiber_100g::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(fiber_100g) THEN NULL ELSE fiber_100g::DOUBLE END, mean_fiber_100g) END AS fiber_100g,
       CASE WHEN miss_additives_n::DOUBLE / n < 0.3 AND dist_additives_n::DOUBLE / n >= 0.001 THEN coalesce(additives_n::DOUBLE, mean_additives_n) END AS additives_n,
       CASE WHEN miss_nutriscore_score::DOUBLE / n < 0.3 AND dist_nutriscore_score::DOUBLE / n >= 0.001 THEN coalesce(nutriscore_score::DOUBLE, mean_nutriscore_score) END AS nutriscore_score,
       CASE WHEN miss_nova_group::DOUBLE / n < 0.3 AND dist_nova_group::DOUBLE / n >= 0.001 THEN coalesce(nova_group::DOUBLE, mean_nova_group) END AS nova_group,
       CASE WHEN miss_serving_quantity::DOUBLE / n < 0.3 AND dist_serving_quantity::DOUBLE / n >= 0.001 THEN coalesce(CASE WHEN isnan(serving_quantity) THEN NULL ELSE serving_quantity::DOUBLE END, mean_serving_quantity) END AS serving_quantity
FROM food_products, profile
