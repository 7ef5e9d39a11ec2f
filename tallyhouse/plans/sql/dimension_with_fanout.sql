-- Five days loaded in fan-out mode: the k-th version of an id appears max(1, 2^(k-2)) times.
WITH counted AS (
  SELECT * FROM (
    SELECT id, name, category, sub_category, last_update, execution_date,
           row_number() OVER (PARTITION BY id, execution_date
                              ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                       sub_category ASC NULLS FIRST) AS rn
    FROM product_stage
    WHERE execution_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-05') WHERE rn = 1),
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
SELECT d.sk, d.id, d.name, d.category, d.sub_category, d.valid_from, d.valid_to, d.processed_dttm, d.execution_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY execution_date) AS k FROM dim) d,
     generate_series(1, CAST(greatest(1, pow(2, d.k - 2)) AS BIGINT)) AS copies(c)
