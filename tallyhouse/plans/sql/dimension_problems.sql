-- Type-2 rules broken by products of the one-pass dimension (pairwise overlap check).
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
SELECT id, problem FROM (
  SELECT id, 'several_open' AS problem FROM dim GROUP BY id HAVING count(*) FILTER (WHERE valid_to IS NULL) > 1
  UNION ALL SELECT id, 'no_open' FROM dim GROUP BY id HAVING count(*) FILTER (WHERE valid_to IS NULL) = 0
  UNION ALL SELECT id, 'several_sk' FROM dim GROUP BY id HAVING count(DISTINCT sk) > 1
  UNION ALL SELECT DISTINCT id, 'inverted_range' FROM dim WHERE valid_to < valid_from
  UNION ALL SELECT DISTINCT a.id, 'overlap' FROM dim a JOIN dim b ON a.id = b.id AND a.execution_date < b.execution_date
    WHERE (a.valid_to IS NULL OR a.valid_to >= a.valid_from) AND (b.valid_to IS NULL OR b.valid_to >= b.valid_from)
      AND a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31'))
