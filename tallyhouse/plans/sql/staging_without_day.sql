-- Staged products without run date 2024-03-15.
SELECT * FROM product_stage WHERE execution_date IS DISTINCT FROM DATE '2024-03-15'
