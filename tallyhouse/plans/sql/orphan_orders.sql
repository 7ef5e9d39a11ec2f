-- Orders whose customer is null or unknown.
SELECT o.id, o.customer_id FROM shop_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id)
