SELECT product_id, CAST(r AS DOUBLE) AS revenue, CAST(items AS BIGINT) AS items,
       CAST(row_number() OVER w AS BIGINT) AS revenue_rank,
       CAST(sum(r) OVER (ORDER BY r DESC, product_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
           / nullif(CAST(sum(r) OVER () AS DOUBLE), 0) AS cumulative_share
FROM (SELECT product_id, sum(CAST(price AS DECIMAL(18, 2))) AS r, count(*) AS items
      FROM stg_order_items GROUP BY product_id)
WINDOW w AS (ORDER BY r DESC, product_id)
