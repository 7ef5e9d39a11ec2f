-- Sales per order date, product category and currency.
SELECT o.order_date, lower(p.category) AS category, l.currency_id, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(l.quantity * l.price), 0) AS DECIMAL(38, 2)) AS gross_amount,
       CAST(coalesce(sum(l.quantity * l.price * (1 - coalesce(l.discount, 0))), 0) AS DECIMAL(38, 4)) AS net_amount
FROM shop_order_items l
JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN shop_products p ON p.id = l.product_id
GROUP BY ALL
