-- Staged days before 2024-04-30 (loaded at 02:00 on 2024-05-01), then products changed on 2024-04-30
-- staged and applied with the clock 2024-05-01 01:00.
WITH stage AS (
  SELECT id, name, category, sub_category, last_update, execution_date, TIMESTAMP '2024-05-01 02:00:00' AS loaded
  FROM product_stage WHERE execution_date < DATE '2024-04-30'
  UNION ALL
  SELECT id, name, category, sub_category, last_update, DATE '2024-04-30', TIMESTAMP '2024-05-01 01:00:00'
  FROM shop_products
  WHERE last_update >= TIMESTAMP '2024-04-30 00:00:00' AND last_update < TIMESTAMP '2024-05-01 00:00:00'),
counted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, execution_date
                                 ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                          sub_category ASC NULLS FIRST) AS rn
    FROM stage) WHERE rn = 1),
keys AS (
  SELECT id, row_number() OVER (ORDER BY first_day, id) AS sk
  FROM (SELECT id, min(execution_date) AS first_day FROM counted GROUP BY id))
SELECT CAST(k.sk AS BIGINT) AS sk, c.id, c.name, c.category, c.sub_category,
       CAST(c.last_update AS DATE) AS valid_from,
       CAST(lead(CAST(c.last_update AS DATE)) OVER (PARTITION BY c.id ORDER BY c.execution_date) - INTERVAL 1 DAY AS DATE)
         AS valid_to,
       c.loaded AS processed_dttm, c.execution_date
FROM counted c JOIN keys k USING (id)
