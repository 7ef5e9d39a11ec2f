-- Staged products loaded in [2024-03-15 00:00, 2024-03-16 00:00).
SELECT id, name, category, sub_category FROM product_stage
WHERE processed_dttm >= TIMESTAMP '2024-03-15 00:00:00' AND processed_dttm < TIMESTAMP '2024-03-16 00:00:00'
