-- Rows moved by each step of the run of 2024-03-15 from empty tables.
WITH counts AS (
  SELECT 'stg.products' AS target, 1 AS pos, count(*) AS n FROM shop_products
    WHERE last_update >= TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
  UNION ALL SELECT 'stg.currencies', 2, count(*) FROM shop_currencies
    WHERE last_update >= TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
  UNION ALL SELECT 'stg.customers', 3, count(*) FROM shop_customers
    WHERE last_update > TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
  UNION ALL SELECT 'stg.orders', 4, count(*) FROM shop_orders
    WHERE last_update > TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
  UNION ALL SELECT 'stg.order_items', 5, count(*) FROM shop_order_items
    WHERE last_update > TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
  UNION ALL SELECT 'dds.products', 6, count(DISTINCT id) FROM shop_products
    WHERE last_update >= TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00')
SELECT target, DATE '2024-03-15' AS execution_date, CAST(n AS BIGINT) AS rows_moved,
       CASE WHEN n > 0 THEN 'transferred' ELSE 'no data' END AS status
FROM counts
