-- Staged product rows whose change date is not their run date.
SELECT id, execution_date, last_update, CAST(execution_date - CAST(last_update AS DATE) AS INTEGER) AS days_late
FROM product_stage WHERE CAST(last_update AS DATE) <> execution_date
