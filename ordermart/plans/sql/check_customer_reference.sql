SELECT f.order_id, f.customer_id
FROM fct_orders f
WHERE f.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = f.customer_id)
