-- Groups of identical order lines with at least two copies.
SELECT order_id, product_id, quantity, price, currency_id, discount, created, last_update,
       CAST(count(*) AS BIGINT) AS copies
FROM shop_order_items GROUP BY ALL HAVING count(*) > 1
