-- Changed rows per source table and day under both window rules.
WITH days AS (SELECT CAST(d AS DATE) AS change_date
              FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) AS t(d)),
changes AS (
  SELECT 'shop_customers' AS table_name, last_update FROM shop_customers
  UNION ALL SELECT 'shop_products', last_update FROM shop_products
  UNION ALL SELECT 'shop_currencies', last_update FROM shop_currencies
  UNION ALL SELECT 'shop_orders', last_update FROM shop_orders
  UNION ALL SELECT 'shop_order_items', last_update FROM shop_order_items),
counts AS (
  SELECT table_name, CAST(last_update AS DATE) AS change_date, count(*) AS inc,
         count(*) FILTER (WHERE last_update <> date_trunc('day', last_update)) AS exc
  FROM changes WHERE last_update IS NOT NULL GROUP BY 1, 2),
names AS (SELECT DISTINCT table_name FROM changes)
SELECT n.table_name, d.change_date, CAST(coalesce(c.inc, 0) AS BIGINT) AS rows_inclusive,
       CAST(coalesce(c.exc, 0) AS BIGINT) AS rows_exclusive
FROM names n CROSS JOIN days d LEFT JOIN counts c USING (table_name, change_date)
