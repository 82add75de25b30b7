SELECT customer_state, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(total_payment_value) AS BIGINT) AS paid_orders,
       avg(total_payment_value) AS avg_ticket
FROM fct_orders
GROUP BY customer_state
