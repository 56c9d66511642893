-- NULL and NaN filled with the mean of the other values, types kept.
SELECT code,
       CASE WHEN (energy_kcal_100g IS NULL OR isnan(energy_kcal_100g)) THEN m_energy_kcal_100g::FLOAT ELSE energy_kcal_100g END AS energy_kcal_100g,
       CASE WHEN (energy_100g IS NULL OR isnan(energy_100g)) THEN m_energy_100g::FLOAT ELSE energy_100g END AS energy_100g,
       CASE WHEN (fat_100g IS NULL OR isnan(fat_100g)) THEN m_fat_100g::FLOAT ELSE fat_100g END AS fat_100g,
       CASE WHEN (saturated_fat_100g IS NULL OR isnan(saturated_fat_100g)) THEN m_saturated_fat_100g::FLOAT ELSE saturated_fat_100g END AS saturated_fat_100g,
       CASE WHEN (carbohydrates_100g IS NULL OR isnan(carbohydrates_100g)) THEN m_carbohydrates_100g::FLOAT ELSE carbohydrates_100g END AS carbohydrates_100g,
       CASE WHEN (sugars_100g IS NULL OR isnan(sugars_100g)) THEN m_sugars_100g::FLOAT ELSE sugars_100g END AS sugars_100g,
       CASE WHEN (proteins_100g IS NULL OR isnan(proteins_100g)) THEN m_proteins_100g::FLOAT ELSE proteins_100g END AS proteins_100g,
       CASE WHEN (salt_100g IS NULL OR isnan(salt_100g)) THEN m_salt_100g::FLOAT ELSE salt_100g END AS salt_100g,
       CASE WHEN (sodium_100g IS NULL OR isnan(sodium_100g)) THEN m_sodium_100g::FLOAT ELSE sodium_100g END AS sodium_100g,
       CASE WHEN (fiber_100g IS NULL OR isnan(fiber_100g)) THEN m_fiber_100g::FLOAT ELSE fiber_100g END AS fiber_100g,
       CASE WHEN additives_n IS NULL THEN trunc(m_additives_n)::INTEGER ELSE additives_n END AS additives_n,
       CASE WHEN nutriscore_score IS NULL THEN trunc(m_nutriscore_score)::INTEGER ELSE nutriscore_score END AS nutriscore_score,
       CASE WHEN nova_group IS NULL THEN trunc(m_nova_group)::INTEGER ELSE nova_group END AS nova_group,
       CASE WHEN (serving_quantity IS NULL OR isnan(serving_quantity)) THEN m_serving_quantity ELSE serving_quantity END AS serving_quantity
FROM food_products, (SELECT avg(energy_kcal_100g) FILTER (WHERE NOT isnan(energy_kcal_100g)) AS m_energy_kcal_100g, avg(energy_100g) FILTER (WHERE NOT isnan(energy_100g)) AS m_energy_100g, avg(fat_100g) FILTER (WHERE NOT isnan(fat_100g)) AS m_fat_100g, avg(saturated_fat_100g) FILTER (WHERE NOT isnan(saturated_fat_100g)) AS m_saturated_fat_100g, avg(carbohydrates_100g) FILTER (WHERE NOT isnan(carbohydrates_100g)) AS m_carbohydrates_100g, avg(sugars_100g) FILTER (WHERE NOT isnan(sugars_100g)) AS m_sugars_100g, avg(proteins_100g) FILTER (WHERE NOT isnan(proteins_100g)) AS m_proteins_100g, avg(salt_100g) FILTER (WHERE NOT isnan(salt_100g)) AS m_salt_100g, avg(sodium_100g) FILTER (WHERE NOT isnan(sodium_100g)) AS m_sodium_100g, avg(fiber_100g) FILTER (WHERE NOT isnan(fiber_100g)) AS m_fiber_100g, avg(additives_n) AS m_additives_n, avg(nutriscore_score) AS m_nutriscore_score, avg(nova_group) AS m_nova_group, avg(serving_quantity) FILTER (WHERE NOT isnan(serving_quantity)) AS m_serving_quantity FROM food_products) AS m
