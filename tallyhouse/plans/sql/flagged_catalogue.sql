-- The catalogue with pending rows whose key is a multiple of seven flagged as released.
SELECT row_key, product_name, category, sub_category,
       CASE WHEN downloaded = 0 AND row_key % 7 = 0 THEN 1 ELSE downloaded END AS downloaded
FROM product_catalogue
