SELECT purchase_month, revenue, orders,
       CAST(sum(CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)))
            OVER (ORDER BY purchase_month) AS DOUBLE) AS cumulative_revenue,
       CAST(sum(orders) OVER (ORDER BY purchase_month) AS BIGINT) AS cumulative_orders
FROM (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
             CAST(sum(CAST(total_payment_value AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
             CAST(count(*) AS BIGINT) AS orders
      FROM fct_orders GROUP BY 1) m
ORDER BY purchase_month
