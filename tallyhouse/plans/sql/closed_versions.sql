-- The dimension before 2024-03-15 with the day's staged ids' open versions closed.
WITH counted AS (
  SELECT * FROM (
    SELECT id, name, category, sub_category, last_update, execution_date,
           row_number() OVER (PARTITION BY id, execution_date
                              ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                       sub_category ASC NULLS FIRST) AS rn
    FROM product_stage
    WHERE execution_date < DATE '2024-03-15') WHERE rn = 1),
keys AS (
  SELECT id, row_number() OVER (ORDER BY first_day, id) AS sk
  FROM (SELECT id, min(execution_date) AS first_day FROM counted GROUP BY id)),
dim AS (
  SELECT CAST(k.sk AS BIGINT) AS sk, c.id, c.name, c.category, c.sub_category,
         CAST(c.last_update AS DATE) AS valid_from,
         CAST(lead(CAST(c.last_update AS DATE)) OVER (PARTITION BY c.id ORDER BY c.execution_date) - INTERVAL 1 DAY AS DATE)
           AS valid_to,
         TIMESTAMP '2024-05-01 02:00:00' AS processed_dttm, c.execution_date
  FROM counted c JOIN keys k USING (id))
SELECT d.id, d.valid_from,
       CASE WHEN d.valid_to IS NULL AND s.id IS NOT NULL THEN CAST(s.last_update AS DATE) - 1 ELSE d.valid_to END AS valid_to,
       d.execution_date
FROM dim d LEFT JOIN (
  SELECT id, max(last_update) AS last_update FROM product_stage WHERE execution_date = DATE '2024-03-15' GROUP BY id) s
  ON d.id = s.id
