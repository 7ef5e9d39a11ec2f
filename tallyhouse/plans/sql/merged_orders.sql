WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY source_id
               ORDER BY execution_date DESC, processed_dttm DESC NULLS LAST, customer_id NULLS FIRST, order_date NULLS FIRST,
                        ship_date NULLS FIRST, ship_mode NULLS FIRST) AS place,
           min(execution_date) OVER (PARTITION BY source_id) AS first_execution_date
    FROM order_stage
)
SELECT source_id, customer_id, order_date, ship_date, ship_mode, first_execution_date, execution_date AS last_execution_date
FROM ranked
WHERE place = 1
