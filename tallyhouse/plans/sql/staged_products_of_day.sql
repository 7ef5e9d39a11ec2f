-- Staged product rows of run date 2024-03-15.
SELECT * FROM product_stage WHERE execution_date = DATE '2024-03-15'
