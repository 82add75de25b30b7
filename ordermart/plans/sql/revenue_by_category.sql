SELECT product_category_name_english,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS items
FROM fct_order_items
GROUP BY product_category_name_english
ORDER BY revenue DESC, product_category_name_english ASC NULLS LAST
