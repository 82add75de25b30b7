SELECT customer_state, CAST(count(*) AS BIGINT) AS delivered_orders,
       CAST(count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                                   > CAST(order_estimated_delivery_date AS DATE)) AS BIGINT)
           AS late_orders,
       count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                              > CAST(order_estimated_delivery_date AS DATE)) / count(*)
           AS late_rate
FROM fct_orders
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY customer_state
