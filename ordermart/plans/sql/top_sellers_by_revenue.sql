SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank,
       seller_id, revenue, items, orders
FROM (SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
             CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM fct_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id) s
ORDER BY rank
LIMIT 20
