WITH repeated AS (
    SELECT id, early, (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY early DESC, id) AS new_id
    FROM (SELECT id, order_date < DATE '2024-04-01' AS early FROM shop_orders)
)
SELECT order_id, product_id, quantity, price, currency_id, discount, created, last_update FROM shop_order_items
UNION ALL
SELECT r.new_id, i.product_id, i.quantity, i.price, i.currency_id, i.discount,
       CASE WHEN r.early THEN TIMESTAMP '2024-05-01 10:00:00' ELSE TIMESTAMP '2024-05-02 10:00:00' END,
       CASE WHEN r.early THEN TIMESTAMP '2024-05-01 10:00:00' ELSE TIMESTAMP '2024-05-02 10:00:00' END
FROM shop_order_items i
JOIN repeated r ON i.order_id = r.id
