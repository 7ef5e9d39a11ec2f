-- New product ids for unreleased catalogue rows, above the highest product id.
SELECT row_key, CAST((SELECT coalesce(max(id), 0) FROM shop_products) + row_number() OVER (ORDER BY row_key) AS BIGINT)
         AS new_id
FROM product_catalogue WHERE downloaded = 0
