SELECT customer_unique_id,
       CAST(date_diff('day', max(order_purchase_date),
                      (SELECT max(order_purchase_date) FROM fct_orders)) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(sum(CAST(coalesce(total_payment_value, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS monetary
FROM person_orders
GROUP BY customer_unique_id
