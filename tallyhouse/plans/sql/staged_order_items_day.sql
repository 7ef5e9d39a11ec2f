-- Order lines changed strictly inside 2024-03-15, repeats kept.
SELECT order_id, product_id, quantity, price, currency_id, discount, created, last_update,
       'SLS' AS source_db, TIMESTAMP '2024-03-16 01:00:00' AS processed_dttm, DATE '2024-03-15' AS execution_date
FROM shop_order_items
WHERE last_update > TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
