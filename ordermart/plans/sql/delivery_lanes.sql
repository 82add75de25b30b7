SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS parcels,
       avg(date_diff('day', CAST(carried AS DATE), CAST(delivered AS DATE))) AS avg_transit_days,
       avg(CASE WHEN CAST(delivered AS DATE) > CAST(estimated AS DATE) THEN 1.0 ELSE 0.0 END) AS late_share
FROM (SELECT DISTINCT i.order_id, i.seller_id, s.seller_state, c.customer_state,
             o.order_delivered_carrier_date AS carried, o.order_delivered_customer_date AS delivered,
             o.order_estimated_delivery_date AS estimated
      FROM stg_order_items i
      JOIN stg_sellers s ON i.seller_id = s.seller_id
      JOIN stg_orders o ON i.order_id = o.order_id
      JOIN stg_customers c ON o.customer_id = c.customer_id)
WHERE carried IS NOT NULL AND delivered IS NOT NULL AND estimated IS NOT NULL
GROUP BY seller_state, customer_state
