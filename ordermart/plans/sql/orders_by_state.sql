SELECT customer_state, CAST(count(*) AS BIGINT) AS orders
FROM fct_orders
GROUP BY customer_state
ORDER BY orders DESC, customer_state ASC NULLS LAST
