-- Per product the version valid on 2024-04-01, the latest run date if several.
WITH counted AS (
  SELECT * FROM (
    SELECT id, name, category, sub_category, last_update, execution_date,
           row_number() OVER (PARTITION BY id, execution_date
                              ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                       sub_category ASC NULLS FIRST) AS rn
    FROM product_stage
    ) WHERE rn = 1),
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
SELECT sk, id, name, category, sub_category, valid_from, valid_to FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY execution_date DESC) AS pick FROM dim
  WHERE valid_from <= DATE '2024-04-01' AND (valid_to IS NULL OR DATE '2024-04-01' <= valid_to)) WHERE pick = 1
