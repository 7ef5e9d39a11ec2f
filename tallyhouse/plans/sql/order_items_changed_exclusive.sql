-- Order lines changed in (2024-03-15 00:00, 2024-03-16 00:00).
SELECT * FROM shop_order_items
WHERE last_update > TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
