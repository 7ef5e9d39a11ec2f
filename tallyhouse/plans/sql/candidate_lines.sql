-- The three smallest orders of 2024-03-15 paired with every product.
SELECT o.id AS order_id, p.id AS product_id
FROM (SELECT id FROM shop_orders WHERE order_date = DATE '2024-03-15' ORDER BY id LIMIT 3) o CROSS JOIN shop_products p
