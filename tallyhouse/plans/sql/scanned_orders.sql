-- The orders table as stored.
SELECT id, customer_id, order_date, ship_date, ship_mode, last_update FROM shop_orders
