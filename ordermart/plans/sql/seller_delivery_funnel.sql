SELECT i.seller_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at)) AS BIGINT)
           AS handoff_lines,
       avg((epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at)) / 3600.0)
           AS avg_handoff_hours,
       CAST(count(epoch(o.order_delivered_customer_date) - epoch(o.order_delivered_carrier_date))
            AS BIGINT) AS transit_lines,
       avg((epoch(o.order_delivered_customer_date) - epoch(o.order_delivered_carrier_date))
           / 3600.0) AS avg_transit_hours
FROM stg_order_items i
JOIN (SELECT DISTINCT order_id, order_approved_at, order_delivered_carrier_date,
             order_delivered_customer_date FROM stg_orders) o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL
GROUP BY i.seller_id
