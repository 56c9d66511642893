-- The numeric columns of the products table, in table order.
SELECT energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g, proteins_100g, salt_100g, sodium_100g, fiber_100g, additives_n, nutriscore_score, nova_group, serving_quantity
FROM food_products
