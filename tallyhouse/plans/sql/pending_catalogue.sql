-- Catalogue rows not yet released.
SELECT row_key, product_name, category, sub_category FROM product_catalogue WHERE downloaded = 0
