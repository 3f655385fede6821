WITH r AS (SELECT DISTINCT * FROM reviews),
     pairs AS (SELECT DISTINCT o.customer_id, l.product_id
               FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id)
SELECT r.review_id, r.customer_id, r.product_id FROM r
WHERE NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.customer_id = r.customer_id
                                        AND pairs.product_id = r.product_id)
