-- Currency changes of 2024-03-01 .. 2024-04-30, each on the day of its change.
SELECT id, code, name, created, last_update,
       'SLS' AS source_db, TIMESTAMP '2024-05-01 01:00:00' AS processed_dttm, CAST(last_update AS DATE) AS execution_date
FROM shop_currencies
WHERE last_update >= TIMESTAMP '2024-03-01 00:00:00' AND last_update < TIMESTAMP '2024-05-01 00:00:00'
