-- Currencies changed on 2024-03-15 (start included).
SELECT id, code, name, created, last_update,
       'SLS' AS source_db, TIMESTAMP '2024-03-16 01:00:00' AS processed_dttm, DATE '2024-03-15' AS execution_date
FROM shop_currencies
WHERE last_update >= TIMESTAMP '2024-03-15 00:00:00' AND last_update < TIMESTAMP '2024-03-16 00:00:00'
