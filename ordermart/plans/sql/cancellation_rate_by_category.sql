SELECT product_category_name_english, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS BIGINT)
           AS lost_items,
       count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) / count(*) AS lost_rate
FROM fct_order_items
WHERE order_status IS NOT NULL
GROUP BY product_category_name_english
