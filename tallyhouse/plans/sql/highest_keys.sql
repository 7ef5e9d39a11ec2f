-- Highest key of each keyed table, 0 when empty.
SELECT 'shop_customers' AS table_name, CAST(coalesce(max(id), 0) AS BIGINT) AS max_key FROM shop_customers
UNION ALL SELECT 'shop_products', CAST(coalesce(max(id), 0) AS BIGINT) FROM shop_products
UNION ALL SELECT 'shop_orders', CAST(coalesce(max(id), 0) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'product_catalogue', CAST(coalesce(max(row_key), 0) AS BIGINT) FROM product_catalogue
