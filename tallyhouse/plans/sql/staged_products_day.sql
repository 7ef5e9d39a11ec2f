-- Products changed on 2024-03-15 (start included), stamped with the load time 01:00 plus three hours.
SELECT id, name, category, sub_category, created_dt, last_update,
       'SLS' AS source_db, TIMESTAMP '2024-03-16 04:00:00' AS processed_dttm, DATE '2024-03-15' AS execution_date
FROM shop_products
WHERE last_update >= TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
