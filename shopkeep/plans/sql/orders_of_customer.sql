SELECT DISTINCT * FROM shop_orders WHERE customer_id = 5
