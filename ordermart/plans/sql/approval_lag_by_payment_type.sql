SELECT p.payment_type, CAST(count(*) AS BIGINT) AS orders,
       avg((epoch(o.order_approved_at) - epoch(o.order_purchase_timestamp)) / 3600.0)
           AS avg_lag_hours,
       max((epoch(o.order_approved_at) - epoch(o.order_purchase_timestamp)) / 3600.0)
           AS max_lag_hours
FROM stg_orders o
JOIN (SELECT DISTINCT order_id, payment_type FROM stg_order_payments
      WHERE payment_sequential = 1) p ON o.order_id = p.order_id
WHERE o.order_approved_at IS NOT NULL
GROUP BY p.payment_type
