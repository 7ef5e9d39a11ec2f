-- Distinct (order, product) pairs of lines whose order or product is missing.
SELECT order_id, product_id,
       CASE WHEN o.id IS NULL AND p.id IS NULL THEN 'both' WHEN o.id IS NULL THEN 'order' ELSE 'product' END AS missing,
       CAST(lines AS BIGINT) AS lines
FROM (SELECT order_id, product_id, count(*) AS lines FROM shop_order_items GROUP BY 1, 2) l
LEFT JOIN shop_orders o ON l.order_id = o.id
LEFT JOIN shop_products p ON l.product_id = p.id
WHERE o.id IS NULL OR p.id IS NULL
