SELECT customer_state, avg(delivery_days) AS avg_delivery_days,
       CAST(count(*) AS BIGINT) AS delivered_orders
FROM fct_orders
WHERE delivery_days IS NOT NULL
GROUP BY customer_state
ORDER BY avg_delivery_days DESC, customer_state ASC NULLS LAST
