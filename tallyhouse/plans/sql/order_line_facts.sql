-- Order lines with their order and the product version valid on the order date.
WITH counted AS (
  SELECT * FROM (
    SELECT id, name, category, sub_category, last_update, execution_date,
           row_number() OVER (PARTITION BY id, execution_date
                              ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                       sub_category ASC NULLS FIRST) AS rn
    FROM product_stage) WHERE rn = 1),
keys AS (
  SELECT id, row_number() OVER (ORDER BY first_day, id) AS sk
  FROM (SELECT id, min(execution_date) AS first_day FROM counted GROUP BY id)),
dim AS (
  SELECT k.sk, c.id, c.name, c.execution_date, CAST(c.last_update AS DATE) AS valid_from,
         CAST(lead(CAST(c.last_update AS DATE)) OVER (PARTITION BY c.id ORDER BY c.execution_date) - INTERVAL 1 DAY AS DATE)
           AS valid_to
  FROM counted c JOIN keys k USING (id)),
lines AS (
  SELECT l.order_id, l.product_id, o.customer_id, o.order_date, l.quantity, l.price, l.discount
  FROM shop_order_items l JOIN shop_orders o ON l.order_id = o.id),
pairs AS (
  SELECT product_id, order_date, name FROM (
    SELECT p.product_id, p.order_date, d.name,
           row_number() OVER (PARTITION BY p.product_id, p.order_date ORDER BY d.execution_date DESC) AS pick
    FROM (SELECT DISTINCT product_id, order_date FROM lines) p
    JOIN dim d ON d.id = p.product_id AND d.valid_from <= p.order_date
              AND (d.valid_to IS NULL OR p.order_date <= d.valid_to)) WHERE pick = 1)
SELECT l.order_id, l.product_id, l.customer_id, l.order_date, l.quantity, l.price, l.discount,
       CAST(k.sk AS BIGINT) AS product_sk, p.name AS product_name
FROM lines l
LEFT JOIN pairs p ON p.product_id = l.product_id AND p.order_date = l.order_date
LEFT JOIN keys k ON k.id = l.product_id
