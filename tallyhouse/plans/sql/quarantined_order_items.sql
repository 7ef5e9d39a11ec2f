-- Order lines breaking a rule, with the first rule broken.
SELECT * FROM (
  SELECT l.*, CASE
      WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity'
      WHEN l.price IS NULL OR l.price < 0 THEN 'no_price'
      WHEN l.discount IS NULL OR l.discount < 0 OR l.discount > 0.20 THEN 'bad_discount'
      WHEN l.currency_id NOT IN (SELECT id FROM shop_currencies WHERE id IS NOT NULL) OR l.currency_id IS NULL THEN 'unknown_currency'
      WHEN l.order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL) OR l.order_id IS NULL THEN 'unknown_order'
      WHEN l.product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL) OR l.product_id IS NULL THEN 'unknown_product'
    END AS reason
  FROM shop_order_items l) WHERE reason IS NOT NULL
