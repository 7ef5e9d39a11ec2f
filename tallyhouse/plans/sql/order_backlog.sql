WITH modes AS (SELECT DISTINCT trim(lower(ship_mode), ' ') AS ship_mode FROM shop_orders),
days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM shop_orders
)
SELECT d.day, m.ship_mode,
       count(o.id) FILTER (WHERE o.order_date = d.day) AS placed_orders,
       count(o.id) FILTER (WHERE o.order_date <= d.day AND (o.ship_date IS NULL OR o.ship_date > d.day)) AS open_orders
FROM days d
CROSS JOIN modes m
LEFT JOIN shop_orders o ON trim(lower(o.ship_mode), ' ') IS NOT DISTINCT FROM m.ship_mode
GROUP BY d.day, m.ship_mode
