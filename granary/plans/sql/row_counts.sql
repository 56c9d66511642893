-- Rows of each input table.
SELECT 'food_products' AS table_name, count(*) AS rows FROM food_products
UNION ALL
SELECT 'product_export_lines' AS table_name, count(*) AS rows FROM product_export_lines
UNION ALL
SELECT 'seed_kernels' AS table_name, count(*) AS rows FROM seed_kernels
UNION ALL
SELECT 'scoring_requests' AS table_name, count(*) AS rows FROM scoring_requests
UNION ALL
SELECT 'prediction_messages' AS table_name, count(*) AS rows FROM prediction_messages
UNION ALL
SELECT 'text_lines' AS table_name, count(*) AS rows FROM text_lines
