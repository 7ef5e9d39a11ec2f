-- Attributes that differ between a product's staged version and the one before it.
WITH counted AS (
  SELECT * FROM product_stage
  QUALIFY row_number() OVER (PARTITION BY id, execution_date
                             ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                      sub_category ASC NULLS FIRST) = 1),
long AS (
  SELECT id, execution_date, 'name' AS attribute, name AS value FROM counted
  UNION ALL SELECT id, execution_date, 'category', category FROM counted
  UNION ALL SELECT id, execution_date, 'sub_category', sub_category FROM counted),
compared AS (
  SELECT id, execution_date, attribute, lag(value) OVER versions AS old_value, value AS new_value,
         row_number() OVER versions AS version
  FROM long WINDOW versions AS (PARTITION BY id, attribute ORDER BY execution_date))
SELECT id, execution_date, attribute, old_value, new_value
FROM compared WHERE version > 1 AND old_value IS DISTINCT FROM new_value
