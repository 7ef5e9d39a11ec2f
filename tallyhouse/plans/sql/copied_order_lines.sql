-- Lines of the orders of 2024-03-15 under new ids above the highest order id.
WITH parents AS (
  SELECT id AS old_id, (SELECT max(id) FROM shop_orders) + row_number() OVER (ORDER BY id) AS new_id
  FROM shop_orders WHERE order_date = DATE '2024-03-15')
SELECT CAST(p.new_id AS BIGINT) AS order_id, l.order_id AS old_order_id, l.product_id, l.quantity, l.price,
       l.currency_id, l.discount
FROM shop_order_items l JOIN parents p ON l.order_id = p.old_id
