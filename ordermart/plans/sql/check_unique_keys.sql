SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS key_value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_sellers', 'seller_id', seller_id, count(*)
FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_customers', 'customer_id', customer_id, count(*)
FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products', 'product_id', product_id, count(*)
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'fct_orders', 'order_id', order_id, count(*)
FROM fct_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
