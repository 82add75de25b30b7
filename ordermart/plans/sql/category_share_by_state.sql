SELECT customer_state, product_category_name_english, CAST(revenue AS DOUBLE) AS revenue, items,
       CASE WHEN sum(revenue) OVER (PARTITION BY customer_state) <> 0
            THEN CAST(revenue AS DOUBLE)
                 / CAST(sum(revenue) OVER (PARTITION BY customer_state) AS DOUBLE) END AS share
FROM (SELECT customer_state, product_category_name_english,
             sum(CAST(price AS DECIMAL(18, 2))) AS revenue, CAST(count(*) AS BIGINT) AS items
      FROM items_with_state
      GROUP BY customer_state, product_category_name_english) c
