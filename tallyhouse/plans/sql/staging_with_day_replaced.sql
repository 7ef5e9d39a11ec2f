-- Staged products with run date 2024-03-15 replaced by a fresh extract of the products table.
SELECT * FROM product_stage WHERE execution_date IS DISTINCT FROM DATE '2024-03-15'
UNION ALL
SELECT id, name, category, sub_category, created_dt, last_update, 'SLS', TIMESTAMP '2024-03-16 04:00:00',
       DATE '2024-03-15'
FROM shop_products
WHERE last_update >= TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
