SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE product_id IS NOT NULL) b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 2
