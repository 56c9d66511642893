-- Mean of each numeric column, ignoring NULL.
SELECT avg(energy_kcal_100g)::DOUBLE AS energy_kcal_100g,
       avg(energy_100g)::DOUBLE AS energy_100g,
       avg(fat_100g)::DOUBLE AS fat_100g,
       avg(saturated_fat_100g)::DOUBLE AS saturated_fat_100g,
       avg(carbohydrates_100g)::DOUBLE AS carbohydrates_100g,
       avg(sugars_100g)::DOUBLE AS sugars_100g,
       avg(proteins_100g)::DOUBLE AS proteins_100g,
       avg(salt_100g)::DOUBLE AS salt_100g,
       avg(sodium_100g)::DOUBLE AS sodium_100g,
       avg(fiber_100g)::DOUBLE AS fiber_100g,
       avg(additives_n)::DOUBLE AS additives_n,
       avg(nutriscore_score)::DOUBLE AS nutriscore_score,
       avg(nova_group)::DOUBLE AS nova_group,
       avg(serving_quantity)::DOUBLE AS serving_quantity
FROM food_products
