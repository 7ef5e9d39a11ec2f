-- Customer changes of 2024-03-01 .. 2024-04-30 not exactly at midnight.
SELECT id AS source_id, name,
       'SLS' AS source_db, TIMESTAMP '2024-05-01 01:00:00' AS processed_dttm, CAST(last_update AS DATE) AS execution_date
FROM shop_customers
WHERE last_update >= TIMESTAMP '2024-03-01 00:00:00' AND last_update < TIMESTAMP '2024-05-01 00:00:00'
  AND last_update <> date_trunc('day', last_update)
