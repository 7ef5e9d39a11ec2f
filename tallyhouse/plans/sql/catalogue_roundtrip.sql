-- The catalogue exactly as stored.
SELECT row_key, product_name, category, sub_category, downloaded FROM product_catalogue
