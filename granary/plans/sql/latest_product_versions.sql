-- Each product code once: the record with the latest modification time,
-- ties broken by the larger remaining values in column order.
SELECT code, product_name, brands, creator, countries_tags,
       created_t AT TIME ZONE 'UTC' AS created_t, last_modified_t AT TIME ZONE 'UTC' AS last_modified_t,
       energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g,
       sugars_100g, proteins_100g, salt_100g, sodium_100g, fiber_100g, additives_n,
       nutriscore_score, nova_group, serving_quantity, ingredients_text
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY code
    ORDER BY last_modified_t DESC NULLS LAST, product_name DESC NULLS LAST, brands DESC NULLS LAST,
             creator DESC NULLS LAST, countries_tags DESC NULLS LAST, created_t DESC NULLS LAST,
             energy_kcal_100g DESC NULLS LAST, energy_100g DESC NULLS LAST, fat_100g DESC NULLS LAST,
             saturated_fat_100g DESC NULLS LAST, carbohydrates_100g DESC NULLS LAST,
             sugars_100g DESC NULLS LAST, proteins_100g DESC NULLS LAST, salt_100g DESC NULLS LAST,
             sodium_100g DESC NULLS LAST, fiber_100g DESC NULLS LAST, additives_n DESC NULLS LAST,
             nutriscore_score DESC NULLS LAST, nova_group DESC NULLS LAST,
             serving_quantity DESC NULLS LAST, ingredients_text DESC NULLS LAST) AS rn
  FROM food_products
)
WHERE rn = 1
