-- Nearest of eleven fixed centres (centre c has every value (c - 5) / 2), ties to the smaller id.
WITH filled AS (
  SELECT code,
         (CASE WHEN (energy_kcal_100g IS NULL OR isnan(energy_kcal_100g)) THEN m_energy_kcal_100g::FLOAT ELSE energy_kcal_100g END)::DOUBLE AS energy_kcal_100g,
         (CASE WHEN (energy_100g IS NULL OR isnan(energy_100g)) THEN m_energy_100g::FLOAT ELSE energy_100g END)::DOUBLE AS energy_100g,
         (CASE WHEN (fat_100g IS NULL OR isnan(fat_100g)) THEN m_fat_100g::FLOAT ELSE fat_100g END)::DOUBLE AS fat_100g,
         (CASE WHEN (saturated_fat_100g IS NULL OR isnan(saturated_fat_100g)) THEN m_saturated_fat_100g::FLOAT ELSE saturated_fat_100g END)::DOUBLE AS saturated_fat_100g,
         (CASE WHEN (carbohydrates_100g IS NULL OR isnan(carbohydrates_100g)) THEN m_carbohydrates_100g::FLOAT ELSE carbohydrates_100g END)::DOUBLE AS carbohydrates_100g,
         (CASE WHEN (sugars_100g IS NULL OR isnan(sugars_100g)) THEN m_sugars_100g::FLOAT ELSE sugars_100g END)::DOUBLE AS sugars_100g,
         (CASE WHEN (proteins_100g IS NULL OR isnan(proteins_100g)) THEN m_proteins_100g::FLOAT ELSE proteins_100g END)::DOUBLE AS proteins_100g,
         (CASE WHEN (salt_100g IS NULL OR isnan(salt_100g)) THEN m_salt_100g::FLOAT ELSE salt_100g END)::DOUBLE AS salt_100g,
         (CASE WHEN (sodium_100g IS NULL OR isnan(sodium_100g)) THEN m_sodium_100g::FLOAT ELSE sodium_100g END)::DOUBLE AS sodium_100g
  FROM food_products, (SELECT avg(energy_kcal_100g) FILTER (WHERE NOT isnan(energy_kcal_100g)) AS m_energy_kcal_100g, avg(energy_100g) FILTER (WHERE NOT isnan(energy_100g)) AS m_energy_100g, avg(fat_100g) FILTER (WHERE NOT isnan(fat_100g)) AS m_fat_100g, avg(saturated_fat_100g) FILTER (WHERE NOT isnan(saturated_fat_100g)) AS m_saturated_fat_100g, avg(carbohydrates_100g) FILTER (WHERE NOT isnan(carbohydrates_100g)) AS m_carbohydrates_100g, avg(sugars_100g) FILTER (WHERE NOT isnan(sugars_100g)) AS m_sugars_100g, avg(proteins_100g) FILTER (WHERE NOT isnan(proteins_100g)) AS m_proteins_100g, avg(salt_100g) FILTER (WHERE NOT isnan(salt_100g)) AS m_salt_100g, avg(sodium_100g) FILTER (WHERE NOT isnan(sodium_100g)) AS m_sodium_100g FROM food_products) AS m
),
stats AS (SELECT avg(energy_kcal_100g) AS a_energy_kcal_100g, stddev_samp(energy_kcal_100g) AS s_energy_kcal_100g, avg(energy_100g) AS a_energy_100g, stddev_samp(energy_100g) AS s_energy_100g, avg(fat_100g) AS a_fat_100g, stddev_samp(fat_100g) AS s_fat_100g, avg(saturated_fat_100g) AS a_saturated_fat_100g, stddev_samp(saturated_fat_100g) AS s_saturated_fat_100g, avg(carbohydrates_100g) AS a_carbohydrates_100g, stddev_samp(carbohydrates_100g) AS s_carbohydrates_100g, avg(sugars_100g) AS a_sugars_100g, stddev_samp(sugars_100g) AS s_sugars_100g, avg(proteins_100g) AS a_proteins_100g, stddev_samp(proteins_100g) AS s_proteins_100g, avg(salt_100g) AS a_salt_100g, stddev_samp(salt_100g) AS s_salt_100g, avg(sodium_100g) AS a_sodium_100g, stddev_samp(sodium_100g) AS s_sodium_100g FROM filled),
scaled AS (
  SELECT code,
         CASE WHEN s_energy_kcal_100g IS NULL OR s_energy_kcal_100g = 0 THEN 0.0 ELSE (energy_kcal_100g - a_energy_kcal_100g) / s_energy_kcal_100g END AS energy_kcal_100g,
         CASE WHEN s_energy_100g IS NULL OR s_energy_100g = 0 THEN 0.0 ELSE (energy_100g - a_energy_100g) / s_energy_100g END AS energy_100g,
         CASE WHEN s_fat_100g IS NULL OR s_fat_100g = 0 THEN 0.0 ELSE (fat_100g - a_fat_100g) / s_fat_100g END AS fat_100g,
         CASE WHEN s_saturated_fat_100g IS NULL OR s_saturated_fat_100g = 0 THEN 0.0 ELSE (saturated_fat_100g - a_saturated_fat_100g) / s_saturated_fat_100g END AS saturated_fat_100g,
         CASE WHEN s_carbohydrates_100g IS NULL OR s_carbohydrates_100g = 0 THEN 0.0 ELSE (carbohydrates_100g - a_carbohydrates_100g) / s_carbohydrates_100g END AS carbohydrates_100g,
         CASE WHEN s_sugars_100g IS NULL OR s_sugars_100g = 0 THEN 0.0 ELSE (sugars_100g - a_sugars_100g) / s_sugars_100g END AS sugars_100g,
         CASE WHEN s_proteins_100g IS NULL OR s_proteins_100g = 0 THEN 0.0 ELSE (proteins_100g - a_proteins_100g) / s_proteins_100g END AS proteins_100g,
         CASE WHEN s_salt_100g IS NULL OR s_salt_100g = 0 THEN 0.0 ELSE (salt_100g - a_salt_100g) / s_salt_100g END AS salt_100g,
         CASE WHEN s_sodium_100g IS NULL OR s_sodium_100g = 0 THEN 0.0 ELSE (sodium_100g - a_sodium_100g) / s_sodium_100g END AS sodium_100g
  FROM filled, stats
)
SELECT code, (list_position(d, list_min(d)) - 1)::INTEGER AS cluster
FROM (SELECT code, [pow(energy_kcal_100g - (-2.5), 2) + pow(energy_100g - (-2.5), 2) + pow(fat_100g - (-2.5), 2) + pow(saturated_fat_100g - (-2.5), 2) + pow(carbohydrates_100g - (-2.5), 2) + pow(sugars_100g - (-2.5), 2) + pow(proteins_100g - (-2.5), 2) + pow(salt_100g - (-2.5), 2) + pow(sodium_100g - (-2.5), 2),
  pow(energy_kcal_100g - (-2.0), 2) + pow(energy_100g - (-2.0), 2) + pow(fat_100g - (-2.0), 2) + pow(saturated_fat_100g - (-2.0), 2) + pow(carbohydrates_100g - (-2.0), 2) + pow(sugars_100g - (-2.0), 2) + pow(proteins_100g - (-2.0), 2) + pow(salt_100g - (-2.0), 2) + pow(sodium_100g - (-2.0), 2),
  pow(energy_kcal_100g - (-1.5), 2) + pow(energy_100g - (-1.5), 2) + pow(fat_100g - (-1.5), 2) + pow(saturated_fat_100g - (-1.5), 2) + pow(carbohydrates_100g - (-1.5), 2) + pow(sugars_100g - (-1.5), 2) + pow(proteins_100g - (-1.5), 2) + pow(salt_100g - (-1.5), 2) + pow(sodium_100g - (-1.5), 2),
  pow(energy_kcal_100g - (-1.0), 2) + pow(energy_100g - (-1.0), 2) + pow(fat_100g - (-1.0), 2) + pow(saturated_fat_100g - (-1.0), 2) + pow(carbohydrates_100g - (-1.0), 2) + pow(sugars_100g - (-1.0), 2) + pow(proteins_100g - (-1.0), 2) + pow(salt_100g - (-1.0), 2) + pow(sodium_100g - (-1.0), 2),
  pow(energy_kcal_100g - (-0.5), 2) + pow(energy_100g - (-0.5), 2) + pow(fat_100g - (-0.5), 2) + pow(saturated_fat_100g - (-0.5), 2) + pow(carbohydrates_100g - (-0.5), 2) + pow(sugars_100g - (-0.5), 2) + pow(proteins_100g - (-0.5), 2) + pow(salt_100g - (-0.5), 2) + pow(sodium_100g - (-0.5), 2),
  pow(energy_kcal_100g - (0.0), 2) + pow(energy_100g - (0.0), 2) + pow(fat_100g - (0.0), 2) + pow(saturated_fat_100g - (0.0), 2) + pow(carbohydrates_100g - (0.0), 2) + pow(sugars_100g - (0.0), 2) + pow(proteins_100g - (0.0), 2) + pow(salt_100g - (0.0), 2) + pow(sodium_100g - (0.0), 2),
  pow(energy_kcal_100g - (0.5), 2) + pow(energy_100g - (0.5), 2) + pow(fat_100g - (0.5), 2) + pow(saturated_fat_100g - (0.5), 2) + pow(carbohydrates_100g - (0.5), 2) + pow(sugars_100g - (0.5), 2) + pow(proteins_100g - (0.5), 2) + pow(salt_100g - (0.5), 2) + pow(sodium_100g - (0.5), 2),
  pow(energy_kcal_100g - (1.0), 2) + pow(energy_100g - (1.0), 2) + pow(fat_100g - (1.0), 2) + pow(saturated_fat_100g - (1.0), 2) + pow(carbohydrates_100g - (1.0), 2) + pow(sugars_100g - (1.0), 2) + pow(proteins_100g - (1.0), 2) + pow(salt_100g - (1.0), 2) + pow(sodium_100g - (1.0), 2),
  pow(energy_kcal_100g - (1.5), 2) + pow(energy_100g - (1.5), 2) + pow(fat_100g - (1.5), 2) + pow(saturated_fat_100g - (1.5), 2) + pow(carbohydrates_100g - (1.5), 2) + pow(sugars_100g - (1.5), 2) + pow(proteins_100g - (1.5), 2) + pow(salt_100g - (1.5), 2) + pow(sodium_100g - (1.5), 2),
  pow(energy_kcal_100g - (2.0), 2) + pow(energy_100g - (2.0), 2) + pow(fat_100g - (2.0), 2) + pow(saturated_fat_100g - (2.0), 2) + pow(carbohydrates_100g - (2.0), 2) + pow(sugars_100g - (2.0), 2) + pow(proteins_100g - (2.0), 2) + pow(salt_100g - (2.0), 2) + pow(sodium_100g - (2.0), 2),
  pow(energy_kcal_100g - (2.5), 2) + pow(energy_100g - (2.5), 2) + pow(fat_100g - (2.5), 2) + pow(saturated_fat_100g - (2.5), 2) + pow(carbohydrates_100g - (2.5), 2) + pow(sugars_100g - (2.5), 2) + pow(proteins_100g - (2.5), 2) + pow(salt_100g - (2.5), 2) + pow(sodium_100g - (2.5), 2)] AS d FROM scaled)
