SELECT customer_unique_id, order_id, order_purchase_timestamp, customer_state
FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                   ORDER BY order_purchase_timestamp, order_id) AS rn
      FROM person_orders) p
WHERE rn = 1
