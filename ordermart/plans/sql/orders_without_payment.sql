SELECT o.order_id, o.order_status, o.order_purchase_date
FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_order_payments p WHERE p.order_id = o.order_id)
