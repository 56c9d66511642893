-- NULLs filled with the whole-table mean, every numeric column as double.
SELECT code,
       coalesce(energy_kcal_100g::DOUBLE, m_energy_kcal_100g) AS energy_kcal_100g,
       coalesce(energy_100g::DOUBLE, m_energy_100g) AS energy_100g,
       coalesce(fat_100g::DOUBLE, m_fat_100g) AS fat_100g,
       coalesce(saturated_fat_100g::DOUBLE, m_saturated_fat_100g) AS saturated_fat_100g,
       coalesce(carbohydrates_100g::DOUBLE, m_carbohydrates_100g) AS carbohydrates_100g,
       coalesce(sugars_100g::DOUBLE, m_sugars_100g) AS sugars_100g,
       coalesce(proteins_100g::DOUBLE, m_proteins_100g) AS proteins_100g,
       coalesce(salt_100g::DOUBLE, m_salt_100g) AS salt_100g,
       coalesce(sodium_100g::DOUBLE, m_sodium_100g) AS sodium_100g,
       coalesce(fiber_100g::DOUBLE, m_fiber_100g) AS fiber_100g,
       coalesce(additives_n::DOUBLE, m_additives_n) AS additives_n,
       coalesce(nutriscore_score::DOUBLE, m_nutriscore_score) AS nutriscore_score,
       coalesce(nova_group::DOUBLE, m_nova_group) AS nova_group,
       coalesce(serving_quantity::DOUBLE, m_serving_quantity) AS serving_quantity
FROM food_products, (SELECT avg(energy_kcal_100g)::DOUBLE AS m_energy_kcal_100g, avg(energy_100g)::DOUBLE AS m_energy_100g, avg(fat_100g)::DOUBLE AS m_fat_100g, avg(saturated_fat_100g)::DOUBLE AS m_saturated_fat_100g, avg(carbohydrates_100g)::DOUBLE AS m_carbohydrates_100g, avg(sugars_100g)::DOUBLE AS m_sugars_100g, avg(proteins_100g)::DOUBLE AS m_proteins_100g, avg(salt_100g)::DOUBLE AS m_salt_100g, avg(sodium_100g)::DOUBLE AS m_sodium_100g, avg(fiber_100g)::DOUBLE AS m_fiber_100g, avg(additives_n)::DOUBLE AS m_additives_n, avg(nutriscore_score)::DOUBLE AS m_nutriscore_score, avg(nova_group)::DOUBLE AS m_nova_group, avg(serving_quantity)::DOUBLE AS m_serving_quantity FROM food_products) AS m
