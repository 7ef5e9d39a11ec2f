-- One staged product row per id and run date: the latest change, ties by the smallest other values.
SELECT id, name, category, sub_category, created_dt, last_update, source_db, processed_dttm, execution_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id, execution_date
                               ORDER BY last_update DESC, name ASC NULLS FIRST, category ASC NULLS FIRST,
                                        sub_category ASC NULLS FIRST, created_dt ASC NULLS FIRST,
                                        processed_dttm ASC NULLS FIRST) AS rn
  FROM product_stage) WHERE rn = 1
