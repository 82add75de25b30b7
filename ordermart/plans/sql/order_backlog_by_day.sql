SELECT d.day,
       count(*) FILTER (WHERE o.order_id IS NOT NULL AND NOT coalesce(o.order_approved_at::DATE <= d.day, false)) AS awaiting_approval,
       count(*) FILTER (WHERE coalesce(o.order_approved_at::DATE <= d.day, false)
                          AND NOT coalesce(o.order_delivered_carrier_date::DATE <= d.day, false)) AS awaiting_carrier,
       count(*) FILTER (WHERE coalesce(o.order_approved_at::DATE <= d.day, false)
                          AND coalesce(o.order_delivered_carrier_date::DATE <= d.day, false)) AS awaiting_delivery,
       count(*) FILTER (WHERE o.order_estimated_delivery_date::DATE < d.day) AS overdue
FROM (SELECT unnest(generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY))::DATE AS day FROM stg_orders) d
LEFT JOIN (SELECT DISTINCT * FROM stg_orders
           WHERE NOT coalesce(order_status IN ('canceled', 'unavailable'), false)
             AND NOT (coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NULL)) o
  ON o.order_purchase_date <= d.day AND NOT coalesce(o.order_delivered_customer_date::DATE <= d.day, false)
GROUP BY d.day
