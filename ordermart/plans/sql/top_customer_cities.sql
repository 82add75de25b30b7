SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_state, customer_city) AS INTEGER)
           AS rank,
       customer_state, customer_city, orders
FROM (SELECT customer_state, customer_city, CAST(count(*) AS BIGINT) AS orders
      FROM fct_orders
      WHERE customer_state IS NOT NULL AND customer_city IS NOT NULL
      GROUP BY customer_state, customer_city) c
ORDER BY rank
LIMIT 20
