-- Order lines the exclusive daily window selects, per day of 2024-03-01 .. 2024-04-30.
WITH days AS (SELECT CAST(d AS DATE) AS execution_date
              FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) AS t(d)),
moved AS (SELECT CAST(last_update AS DATE) AS execution_date, count(*) AS n
          FROM shop_order_items
          WHERE last_update <> date_trunc('day', last_update)
          GROUP BY 1)
SELECT d.execution_date, CAST(coalesce(m.n, 0) AS BIGINT) AS rows_moved,
       CASE WHEN coalesce(m.n, 0) > 0 THEN 'transferred' ELSE 'no data' END AS status
FROM days d LEFT JOIN moved m USING (execution_date)
