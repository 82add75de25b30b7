SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS orders,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(sum(CAST(total_payment_value AS DECIMAL(18, 2))) AS DOUBLE) AS total_paid
FROM person_orders
GROUP BY customer_unique_id
