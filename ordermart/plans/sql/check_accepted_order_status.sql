SELECT order_status, CAST(count(*) AS BIGINT) AS occurrences
FROM stg_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced',
                           'processing', 'shipped', 'unavailable')
GROUP BY order_status
